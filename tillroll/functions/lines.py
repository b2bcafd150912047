"""Cleaning, splitting and validating the lines of the text extracts.

All checks are native column expressions (regular expressions and
``try_cast``), so parsing runs in whole-stage code generation and a bad line
never fails the job: it gets a reason instead.

Line rules shared by every feed: a leading byte-order mark and trailing
spaces, tabs and carriage returns are removed; a line empty after that is
blank. Integers are base-10 with an optional minus and must fit the target
type; money of any size has an optional minus, digits and at most two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import is_integer_text

# Patterns of valid field text. They end in \z, since $ would also match
# before a line break at the end.
MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} "
                     r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
# One comma-separated field, quoted or not, preceded by its comma. A quoted
# part runs to its closing quote ("" inside stands for one quote) and may be
# followed by plain text. Possessive repeats never step back, so fields of any
# length are matched without recursion.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'
QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"'

# The byte-order mark some tools put at the start of a text file.
BYTE_ORDER_MARK = "\ufeff"

# Reasons a non-blank line is quarantined, in the order they are checked.
REASONS = ("field_count", "bad_integer", "bad_date", "bad_money")


def clean_line(value: str | Column = "value") -> Column:
    """The line without a leading byte-order mark and trailing spaces, tabs
    and carriage returns (prefix test and trim, no regular expression)."""
    c = F.col(value) if isinstance(value, str) else value
    no_mark = F.when(c.startswith(BYTE_ORDER_MARK),
                     F.substring(c, 2, 2_147_483_647)).otherwise(c)
    return F.rtrim(no_mark, F.lit(" \t\r"))


def is_blank(cleaned: Column) -> Column:
    return cleaned == F.lit("")


def split_fields(cleaned: Column) -> Column:
    """Plain comma split, keeping empty trailing fields."""
    return F.split(cleaned, ",", -1)


def split_csv_fields(cleaned: Column) -> Column:
    """Comma split that respects double quotes; quoted fields are returned
    without their quotes and with doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), cleaned),
                               F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    rest = F.substring(field, F.length(inner) + 3, F.length(field))
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')),
                                   rest)).otherwise(field)


def is_money_text(c: Column) -> Column:
    """Text is an amount; whether a column can hold it is another question."""
    return c.rlike(MONEY_PATTERN)


def is_timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' naming a real calendar time."""
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def field(parts: Column, i: int) -> Column:
    """Zero-based field ``i``; NULL when the line is shorter."""
    return F.get(parts, i)


def order_line_reason(parts: Column) -> Column:
    """First failed check of an orders line, NULL when it is valid."""
    customer = field(parts, 2)
    return (F.when(F.size(parts) != 4, "field_count")
            .when(~is_integer_text(field(parts, 0))
                  | ~((customer == "") | is_integer_text(customer)),
                  "bad_integer")
            .when(~is_timestamp_text(field(parts, 1)), "bad_date"))


def item_line_reason(parts: Column, quantity_bits: int = 32) -> Column:
    """First failed check of an order_items line, NULL when it is valid."""
    ints = (is_integer_text(field(parts, 0)) & is_integer_text(field(parts, 1))
            & is_integer_text(field(parts, 2))
            & is_integer_text(field(parts, 3), bits=quantity_bits))
    money = is_money_text(field(parts, 4)) & is_money_text(field(parts, 5))
    return (F.when(F.size(parts) != 6, "field_count")
            .when(~ints, "bad_integer")
            .when(~money, "bad_money"))


def product_line_reason(parts: Column) -> Column:
    """First failed check of a products line, NULL when it is valid."""
    return (F.when(F.size(parts) < 3, "field_count")
            .when(~is_integer_text(field(parts, 0)), "bad_integer"))
