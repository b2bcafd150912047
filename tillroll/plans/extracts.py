"""Jobs over the raw comma-separated extracts (the ``raw_lines`` table).

The loaders receive text files of three feeds -- orders, order_items and
products. These jobs count and preview the files, infer field types, parse
valid lines into typed rows under a declared schema, quarantine invalid
lines with the first reason they fail, and run the daily revenue job
straight from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lines import (clean_line, field, is_blank,
                                      is_integer_text, is_timestamp_text,
                                      item_line_reason, order_line_reason,
                                      product_line_reason, split_csv_fields,
                                      split_fields)
from tillroll.sources import files
from tillroll.sources.tables import SCHEMAS, ShopTables
from tillroll.functions.columns import format_line

# DuckDB expression of a cleaned extract line, for the SQL statements below.
CLEAN_LINE_SQL = ("regexp_replace(regexp_replace(value, '^' || chr(65279), ''), "
                  "'[ \\t\\r]+\\z', '')")


def with_reason(df: DataFrame, reason) -> DataFrame:
    """Add the ``reason`` column through a generator (a one-element explode).

    A filter on the reason cannot be pushed through a generator, so Catalyst
    does not copy the whole split-and-validate expression into the filter
    and evaluate it several times per line."""
    return df.select("*", F.explode(F.array(reason)).alias("reason"))


def cleaned_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Lines of one feed (or all) with a ``clean`` column and blanks
    dropped."""
    if feed is not None:
        lines = lines.where(F.col("feed") == F.lit(feed))
    return (lines.withColumn("clean", clean_line("value"))
            .where(~is_blank(F.col("clean"))))


# --- File overviews ---------------------------------------------------------

FEED_LINE_COUNTS_SQL = f"""
SELECT file_name, MIN(feed) AS feed, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {CLEAN_LINE_SQL} = '') AS blank_lines
FROM raw_lines GROUP BY 1
"""


def feed_line_counts(lines: DataFrame) -> DataFrame:
    """Per extract file: its feed, its lines and its blank lines (empty after
    cleaning), repeats included."""
    return lines.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(clean_line("value"))).alias("blank_lines"))


def feed_line_counts_from(spark: SparkSession, base: str) -> DataFrame:
    return feed_line_counts(ShopTables(spark, base).raw_lines)


FIRST_LINE_PER_FILE_SQL = """
SELECT file_name, arg_min(feed, (line_no, line_id)) AS feed,
       arg_min(value, (line_no, line_id)) AS value
FROM raw_lines GROUP BY 1
"""


def first_line_per_file(lines: DataFrame) -> DataFrame:
    """The first line (smallest line number, then line id) of every file,
    exactly as stored -- byte-order marks and trailing characters kept."""
    first = F.min_by(F.struct("feed", "value"), F.struct("line_no", "line_id"))
    return (lines.groupBy("file_name").agg(first.alias("__f"))
            .select("file_name", F.col("__f.feed").alias("feed"),
                    F.col("__f.value").alias("value")))


def first_line_per_file_from(spark: SparkSession, base: str) -> DataFrame:
    return first_line_per_file(ShopTables(spark, base).raw_lines)


# --- Parsing -----------------------------------------------------------------

_ORDER_CHECKS_SQL = """
len(p) = 4
AND regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
AND (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL))
AND regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
AND try_cast(p[2] AS TIMESTAMP) IS NOT NULL
"""

PARSE_ORDER_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, string_split({CLEAN_LINE_SQL}, ',') AS p
  FROM raw_lines WHERE feed = 'orders' AND {CLEAN_LINE_SQL} <> ''
)
SELECT line_id, try_cast(p[1] AS BIGINT) AS order_id,
       try_cast(p[2] AS TIMESTAMP) AS order_date,
       CASE WHEN p[3] = '' THEN NULL ELSE try_cast(p[3] AS BIGINT) END AS order_customer_id,
       p[4] AS order_status
FROM f WHERE {_ORDER_CHECKS_SQL}
"""


def classify_order_lines(lines: DataFrame) -> DataFrame:
    """Non-blank orders lines with their fields and ``reason`` (NULL when
    valid)."""
    parsed = cleaned_lines(lines, "orders").withColumn(
        "parts", split_fields(F.col("clean")))
    return with_reason(parsed, order_line_reason(F.col("parts")))


def order_fields() -> list[Column]:
    """The columns of an order from the ``parts`` of its line.

    Fields are converted with ``try_cast``: on valid lines it gives the same
    values as a cast, and it cannot fail on an invalid line that the
    optimizer happens to evaluate before the validity filter."""
    p = F.col("parts")
    customer = field(p, 2)
    return [field(p, 0).try_cast("bigint").alias("order_id"),
            field(p, 1).try_cast("timestamp_ntz").alias("order_date"),
            F.when(customer == "", None).otherwise(customer.try_cast("bigint"))
            .alias("order_customer_id"),
            field(p, 3).alias("order_status")]


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Typed order rows from the valid lines of the orders extract, repeats
    included; the customer is NULL when its field is empty and the status is
    kept as written. A date keeps six digits of its fraction."""
    return classify_order_lines(lines).where(F.col("reason").isNull()).select(
        "line_id", *order_fields())


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """As :func:`typed_order_lines`, without dates that a timestamp cannot
    hold exactly: those with more than six digits of a fraction."""
    exact = ~F.get(split_fields(clean_line("value")), F.lit(1)).rlike(
        r"\.[0-9]{7}")
    return typed_order_lines(lines.where(exact | exact.isNull()))


def parse_order_lines_from(spark: SparkSession, base: str) -> DataFrame:
    return parse_order_lines(ShopTables(spark, base).raw_lines)


_ITEM_CHECKS_SQL = """
len(p) = 6
AND regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
AND regexp_full_match(p[2], '-?[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL
AND regexp_full_match(p[5], '-?[0-9]+(\\.[0-9]{1,2})?')
AND regexp_full_match(p[6], '-?[0-9]+(\\.[0-9]{1,2})?')
"""

PARSE_ORDER_ITEM_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, string_split({CLEAN_LINE_SQL}, ',') AS p
  FROM raw_lines WHERE feed = 'order_items' AND {CLEAN_LINE_SQL} <> ''
)
SELECT line_id, try_cast(p[1] AS BIGINT) AS order_item_id,
       try_cast(p[2] AS BIGINT) AS order_item_order_id,
       try_cast(p[3] AS BIGINT) AS order_item_product_id,
       try_cast(p[4] AS INTEGER) AS order_item_quantity,
       try_cast(p[5] AS DECIMAL(18,2)) AS order_item_subtotal,
       try_cast(p[6] AS DECIMAL(18,2)) AS order_item_product_price
FROM f WHERE {_ITEM_CHECKS_SQL}
"""


def classify_item_lines(lines: DataFrame,
                        quantity_bits: int = 32) -> DataFrame:
    parsed = cleaned_lines(lines, "order_items").withColumn(
        "parts", split_fields(F.col("clean")))
    return with_reason(parsed, item_line_reason(F.col("parts"), quantity_bits))


def item_fields(money: str = "decimal(18,2)") -> list[Column]:
    """The columns of an order line from the ``parts`` of its text."""
    p = F.col("parts")
    return [field(p, 0).try_cast("bigint").alias("order_item_id"),
            field(p, 1).try_cast("bigint").alias("order_item_order_id"),
            field(p, 2).try_cast("bigint").alias("order_item_product_id"),
            field(p, 3).try_cast("int").alias("order_item_quantity"),
            field(p, 4).try_cast(money).alias("order_item_subtotal"),
            field(p, 5).try_cast(money).alias("order_item_product_price")]


def parse_order_item_lines(lines: DataFrame, quantity_bits: int = 32,
                           money: str = "decimal(18,2)") -> DataFrame:
    """Typed item rows from the valid lines of the order_items extract. A
    valid quantity fits ``quantity_bits`` bits. A quantity or an amount beyond
    its column's type is NULL."""
    valid = classify_item_lines(lines, quantity_bits).where(
        F.col("reason").isNull())
    return valid.select("line_id", *item_fields(money))


def parse_order_item_lines_from(spark: SparkSession, base: str) -> DataFrame:
    return parse_order_item_lines(ShopTables(spark, base).raw_lines)


_CSV_SPLIT_SQL = (f"list_transform(regexp_extract_all(',' || {CLEAN_LINE_SQL}, "
                  "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
                  "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') "
                  "AND ends_with(x, '\"') THEN replace(x[2:length(x) - 1], "
                  "'\"\"', '\"') ELSE x END)")

PARSE_PRODUCT_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, {_CSV_SPLIT_SQL} AS p
  FROM raw_lines WHERE feed = 'products' AND {CLEAN_LINE_SQL} <> ''
)
SELECT line_id, try_cast(p[1] AS BIGINT) AS product_id, p[3] AS product_name
FROM f
WHERE len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+')
  AND try_cast(p[1] AS BIGINT) IS NOT NULL
"""


def classify_product_lines(lines: DataFrame) -> DataFrame:
    parsed = cleaned_lines(lines, "products").withColumn(
        "parts", split_csv_fields(F.col("clean")))
    return with_reason(parsed, product_line_reason(F.col("parts")))


def product_fields() -> list[Column]:
    """The id and name of a product from the ``parts`` of its line."""
    p = F.col("parts")
    return [field(p, 0).try_cast("bigint").alias("product_id"),
            field(p, 2).alias("product_name")]


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Product id and name from the valid lines of the products extract:
    quoted names may hold commas and doubled quotes, and any number of
    further fields is allowed."""
    return classify_product_lines(lines).where(F.col("reason").isNull()
                                               ).select("line_id",
                                                        *product_fields())


def parse_product_lines_from(spark: SparkSession, base: str) -> DataFrame:
    return parse_product_lines(ShopTables(spark, base).raw_lines)


# --- Quarantine ------------------------------------------------------------

# The validation rule of each feed.
_FEED_RULES = {
    "orders": order_line_reason,
    "order_items": item_line_reason,
    "products": product_line_reason,
}

# Columns of a refused line.
REFUSED = ["line_id", "feed", "file_name", "line_no", "value", "reason"]

QUARANTINE_BAD_LINES_SQL = f"""
WITH o AS (
  SELECT line_id, feed, file_name, line_no, string_split({CLEAN_LINE_SQL}, ',') AS p
  FROM raw_lines WHERE feed = 'orders' AND {CLEAN_LINE_SQL} <> ''
), i AS (
  SELECT line_id, feed, file_name, line_no, string_split({CLEAN_LINE_SQL}, ',') AS p
  FROM raw_lines WHERE feed = 'order_items' AND {CLEAN_LINE_SQL} <> ''
), pr AS (
  SELECT line_id, feed, file_name, line_no, {_CSV_SPLIT_SQL} AS p
  FROM raw_lines WHERE feed = 'products' AND {CLEAN_LINE_SQL} <> ''
)
SELECT line_id, feed, file_name, line_no,
  CASE WHEN len(p) <> 4 THEN 'field_count'
       WHEN NOT (regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL)
         OR NOT (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL))
         THEN 'bad_integer'
       ELSE 'bad_date' END AS reason
FROM o WHERE NOT ({_ORDER_CHECKS_SQL})
UNION ALL
SELECT line_id, feed, file_name, line_no,
  CASE WHEN len(p) <> 6 THEN 'field_count'
       WHEN NOT (regexp_full_match(p[1], '-?[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[2], '-?[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL)
         THEN 'bad_integer'
       ELSE 'bad_money' END
FROM i WHERE NOT ({_ITEM_CHECKS_SQL})
UNION ALL
SELECT line_id, feed, file_name, line_no,
  CASE WHEN len(p) < 3 THEN 'field_count' ELSE 'bad_integer' END
FROM pr WHERE NOT (len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+')
                   AND try_cast(p[1] AS BIGINT) IS NOT NULL)
"""


def split_and_classify(lines: DataFrame) -> DataFrame:
    """Every non-blank line of the three feeds with its fields as ``parts`` and
    its ``reason`` (NULL when valid), in one pass over the lines: each feed's
    rules apply to its own lines, and lines of other feeds are left out."""
    feed = F.col("feed")
    cleaned = cleaned_lines(lines.where(feed.isin(*_FEED_RULES)))
    parts = F.when(feed == "products", split_csv_fields(F.col("clean"))
                   ).otherwise(split_fields(F.col("clean")))
    with_parts = cleaned.withColumn("parts", parts)
    reason = None
    for name, rule in _FEED_RULES.items():
        cond, value = feed == name, rule(F.col("parts"))
        reason = (F.when(cond, value) if reason is None
                  else reason.when(cond, value))
    return with_reason(with_parts, reason).select(*REFUSED, "parts")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line of the three feeds with its ``reason``."""
    return split_and_classify(lines).select(*REFUSED)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that fails validation, with the first reason:
    field_count, bad_integer, bad_date or bad_money."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "feed", "file_name", "line_no", "reason"))


def quarantine_bad_lines_from(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_bad_lines(ShopTables(spark, base).raw_lines)


def write_quarantine(lines: DataFrame, path: str,
                     mode: str = "errorifexists") -> None:
    """Write the quarantined lines, with their original text, as a table."""
    (classify_lines(lines).where(F.col("reason").isNotNull())
     .write.mode(mode).parquet(path))


# --- Schema inference ---------------------------------------------------------

INFER_FEED_SCHEMA_SQL = f"""
WITH c AS (
  SELECT feed, {CLEAN_LINE_SQL} AS v FROM raw_lines WHERE {CLEAN_LINE_SQL} <> ''
), p AS (
  SELECT feed, CASE WHEN feed = 'products'
                    THEN {_CSV_SPLIT_SQL.replace(CLEAN_LINE_SQL, 'v')}
                    ELSE string_split(v, ',') END AS parts
  FROM c
), e AS (
  SELECT feed, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position,
         unnest(parts) AS x FROM p
), t AS (
  SELECT feed, position, x,
    regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL AS is_int,
    regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL AS is_big,
    (regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR x = 'NaN') AS is_dbl,
    regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
      AND try_cast(x AS TIMESTAMP) IS NOT NULL AS is_ts
  FROM e
)
SELECT feed, position,
  CASE WHEN COUNT(*) FILTER (WHERE x <> '') = 0 THEN 'string'
       WHEN bool_and(is_int) FILTER (WHERE x <> '') THEN 'int'
       WHEN bool_and(is_big) FILTER (WHERE x <> '') THEN 'bigint'
       WHEN bool_and(is_dbl) FILTER (WHERE x <> '') THEN 'double'
       WHEN bool_and(is_ts) FILTER (WHERE x <> '') THEN 'timestamp'
       ELSE 'string' END AS inferred_type,
  COUNT(*) FILTER (WHERE x <> '') AS filled_values
FROM t GROUP BY 1, 2
"""

DOUBLE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def infer_feed_schema(lines: DataFrame) -> DataFrame:
    """A column type for every field position of every feed, as a
    schema-inferring reader would choose it: the first of int, bigint,
    double, timestamp, string that every non-empty value fits.

    Each value is tested once; one aggregate per (feed, position) counts the
    values that fit each type, so the pass is distributed and partial."""
    cleaned = cleaned_lines(lines)
    parts = F.when(F.col("feed") == "products",
                   split_csv_fields(F.col("clean"))).otherwise(
        split_fields(F.col("clean")))
    values = cleaned.select("feed", F.posexplode(parts).alias("position", "x"))
    x = F.col("x")
    filled = x != ""
    fits = {
        "int": is_integer_text(x, bits=32),
        "bigint": is_integer_text(x),
        "double": x.rlike(DOUBLE_PATTERN) | (x == "NaN"),
        "timestamp": is_timestamp_text(x),
    }
    agg = values.groupBy("feed", "position").agg(
        F.count_if(filled).alias("filled_values"),
        *[F.count_if(filled & fit).alias(f"__{name}")
          for name, fit in fits.items()])
    choice = F.when(F.col("filled_values") == 0, "string")
    for name in fits:
        choice = choice.when(F.col(f"__{name}") == F.col("filled_values"),
                             name)
    return agg.select("feed", F.col("position").cast("int"),
                      choice.otherwise("string").alias("inferred_type"),
                      "filled_values")


def infer_feed_schema_from(spark: SparkSession, base: str) -> DataFrame:
    return infer_feed_schema(ShopTables(spark, base).raw_lines)


# --- Reconciliation with the orders table -----------------------------------

ORDER_EXTRACT_RECONCILIATION_SQL = f"""
WITH v AS ({PARSE_ORDER_LINES_SQL}), c AS (
  SELECT v.line_id, v.order_id,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = v.order_id) AS in_table,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = v.order_id
            AND date_trunc('second', o.order_date) = date_trunc('second', v.order_date)) AS same_date,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = v.order_id
            AND o.order_customer_id IS NOT DISTINCT FROM v.order_customer_id) AS same_customer,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = v.order_id
            AND o.order_status = v.order_status) AS same_status
  FROM v
)
SELECT * FROM c WHERE NOT (in_table AND same_date AND same_customer AND same_status)
"""


def order_extract_reconciliation(lines: DataFrame,
                                 orders: DataFrame) -> DataFrame:
    """Valid lines of the orders extract that the orders table lacks or holds
    differently. A value agrees if any stored row of the order has it; dates
    are compared to the second, and a missing customer equals a missing one.

    The table is reduced to the different values of each order before every
    join, so an order stored a million times still meets a line once."""
    second = F.date_trunc("second", "order_date")
    extracted = typed_order_lines(lines).withColumn("order_date", second)
    stored = orders.withColumn("order_date", second)
    checks = {"in_table": None, "same_date": "order_date",
              "same_customer": "order_customer_id",
              "same_status": "order_status"}
    for name, column in checks.items():
        values = stored.select(
            F.col("order_id").alias("__id"),
            (F.col(column) if column else F.lit(None)).alias("__value"),
            F.lit(True).alias(name)).distinct()
        same = F.col("order_id") == F.col("__id")
        if column:
            same &= F.col(column).eqNullSafe(F.col("__value"))
        extracted = extracted.join(values, same, "left").drop(
            "__id", "__value").withColumn(name, F.coalesce(name,
                                                           F.lit(False)))
    return extracted.where(~(F.col("in_table") & F.col("same_date")
                             & F.col("same_customer") & F.col("same_status"))
                           ).select("line_id", "order_id", *checks)


def order_extract_reconciliation_from(spark: SparkSession, base: str
                                      ) -> DataFrame:
    t = ShopTables(spark, base)
    return order_extract_reconciliation(t.raw_lines, t.orders)


# --- Daily revenue from the text extracts ------------------------------------

DAILY_REVENUE_FROM_TEXT_SQL = f"""
WITH o AS ({PARSE_ORDER_LINES_SQL}), i AS ({PARSE_ORDER_ITEM_LINES_SQL})
SELECT CAST(o.order_date AS DATE) AS order_date,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM o JOIN i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY 1 ORDER BY 1
"""


def daily_revenue_from_text(lines: DataFrame) -> DataFrame:
    """The daily revenue job run on the raw extracts: valid order and item
    lines are parsed, settled orders joined with their items, and subtotals
    summed per calendar day, in date order."""
    from tillroll.plans.revenue import daily_revenue
    orders = typed_order_lines(lines).drop("line_id")
    items = parse_order_item_lines(lines, quantity_bits=64,
                                   money="decimal(27,2)").drop("line_id")
    return daily_revenue(orders, items)


def daily_revenue_from_text_from(spark: SparkSession, base: str
                                 ) -> DataFrame:
    return daily_revenue_from_text(ShopTables(spark, base).raw_lines)


def run_daily_revenue_from_text(spark: SparkSession, lines_path: str,
                                output: str, quarantine: str) -> None:
    """Batch job: read the extract lines (declared schema), write invalid
    non-blank lines with feed, file and line number to ``quarantine``, and
    write 'yyyy-MM-dd,revenue' lines in date order to ``output``. Both
    outputs must not exist yet and must not overlap the input."""
    files.require_inputs(spark, lines_path)
    files.refuse_overlap(spark, output, lines_path)
    files.refuse_overlap(spark, quarantine, lines_path)
    for out in (output, quarantine):
        if files.path_exists(spark, out):
            raise FileExistsError(f"output already exists: {out}")
    lines = spark.read.schema(SCHEMAS["raw_lines"]).parquet(lines_path)
    write_quarantine(lines, quarantine)
    daily = daily_revenue_from_text(lines)
    files.write_text_lines(
        daily, format_line(",", F.date_format("order_date", "yyyy-MM-dd"),
                           "revenue"),
        output, order_by=[F.col("order_date")])


