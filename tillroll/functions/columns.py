"""Scalar column expressions used across the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses that count as a finished sale; compared exactly as stored.
SETTLED_STATUSES = ("COMPLETE", "CLOSED")

# Decimal type of an exact sum of DECIMAL(18,2) money.
REVENUE = T.DecimalType(28, 2)

_MONTH = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_settled(status: str | Column = "order_status",
               statuses: tuple[str, ...] = SETTLED_STATUSES) -> Column:
    """True when the status equals one of ``statuses`` exactly (case and spaces
    matter); NULL statuses are not settled."""
    return col(status).isin(*statuses)


def calendar_date(ts: str | Column = "order_date") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def month_text(ts: str | Column = "order_date") -> Column:
    """'yyyy-MM' text of a wall-clock timestamp or a date.

    Taken from the value's own text: formatting functions read a wall-clock
    time through the session time zone, which moves a time that does not
    exist there (the hour skipped by daylight saving)."""
    return F.substring(col(ts).cast("string"), 1, 7)


def date_text(ts: str | Column = "order_date") -> Column:
    """The 'yyyy-MM-dd HH:mm:ss' text of a wall-clock timestamp, as the
    extracts write it (fraction of a second left out); time-zone free like
    :func:`month_text`."""
    return F.substring(col(ts).cast("string"), 1, 19)


MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp.

    Built from the calendar day and the time of day, so it never passes
    through a time zone: a time that does not exist in the session's zone
    (the hour skipped by a daylight-saving change) keeps its value."""
    c = col(ts)
    day = F.unix_date(F.to_date(c)).cast("bigint")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("bigint")
    micros = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return day * MICROS_PER_DAY + minutes * 60_000_000 + micros


def from_wall_clock_micros(micros: Column) -> Column:
    """Inverse of :func:`wall_clock_micros`: a TIMESTAMP_NTZ."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end`` minus ``start`` in microseconds, for wall-clock timestamps."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of money, NULLs skipped, typed DECIMAL(28,2)."""
    return F.sum(col(c)).cast(REVENUE)


def parse_month(month: str) -> tuple[str, str]:
    """Validate 'yyyy-MM' and return the half-open [start, end) date range."""
    m = _MONTH.fullmatch(month or "")
    if not m:
        raise ValueError(f"month must look like 'yyyy-MM', got {month!r}")
    year, mon = int(m.group(1)), int(m.group(2))
    nxt_year, nxt_mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt_year:04d}-{nxt_mon:02d}-01"


def in_month(ts: str | Column, month: str) -> Column:
    """Timestamp falls in calendar month 'yyyy-MM'.

    Expressed as a range on the stored column, so Parquet row groups outside
    the month are skipped (the predicate is pushed to the scan)."""
    start, end = parse_month(month)
    c = col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (
        c < F.lit(end).cast("timestamp_ntz"))


def strip_white(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_status(c: str | Column = "order_status") -> Column:
    """Status with surrounding white space removed and letters upper-cased."""
    return F.upper(strip_white(c))


def format_line(sep: str, *cols: str | Column) -> Column:
    """Join values as text with ``sep``; a NULL value becomes an empty field
    rather than being skipped, so every line keeps its field count."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit(""))
                              for c in cols])


def recode(c: str | Column, mapping: Mapping[str, str],
           default: str | None) -> Column:
    """Map exact values to labels, with a default for everything else
    (NULL included)."""
    expr = None
    for value, label in mapping.items():
        cond = col(c) == F.lit(value)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def compare(a: str | Column, b: str | Column) -> Column:
    """'greater', 'less' or 'equal' comparing a with b; NULL if either is NULL."""
    a, b = col(a), col(b)
    return (F.when(a > b, "greater").when(a < b, "less")
            .when(a == b, "equal"))


def is_integer_text(c: str | Column, bits: int = 64) -> Column:
    """Text is a base-10 integer (optional minus) that fits ``bits`` bits."""
    target = {32: "int", 64: "bigint"}[bits]
    return col(c).rlike(r"\A-?[0-9]+\z") & col(c).try_cast(target).isNotNull()


def parity_filter(c: str | Column, remainder: int) -> Column:
    """Value leaves ``remainder`` (0 or 1) on division by 2; -3 is odd.

    ``pmod`` keeps the result non-negative, where ``%`` keeps the sign."""
    if remainder not in (0, 1):
        raise ValueError("remainder must be 0 or 1")
    return F.pmod(col(c), F.lit(2)) == F.lit(remainder)


def apply_function(fn: Callable[..., Column], *cols: str | Column) -> Column:
    """Apply a caller's function of one or two columns.

    ``fn`` receives Columns, so arithmetic like ``lambda x, y: x * y`` stays a
    native expression. Opaque Python should be wrapped by the caller in
    ``F.pandas_udf`` to keep Arrow batching."""
    if not 1 <= len(cols) <= 2:
        raise ValueError("the function takes one or two columns")
    return fn(*[col(c) for c in cols])
