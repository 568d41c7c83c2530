"""Raw feed jobs: typed ingestion with quarantine, and whole jobs that start from raw lines.

``raw_lines`` holds comma-separated lines as collected: ``(feed, offset, line)``. A chunk
is sometimes shipped twice, so a ``(feed, offset)`` may occur more than once; the copies
are identical and count as one line. Arrival order within a feed is offset order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rivulet.functions.parse import check_by_layout, parse_columns, split_fields
from rivulet.operators import reconcile
from rivulet.operators.scan import Running, default_buckets, order_splits, running
from rivulet.operators.udfs import expand
from rivulet.plans.clickstream import PAGE_VIEW, running_distinct
from rivulet.plans.payments import match_message
from rivulet.session import work_path
from rivulet.sinks.text import labelled, write_lines
from rivulet.sources.text import read_lines
from rivulet.sources.tables import read_table

# Field layouts of the five feeds, by position: (name, type).
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "sensor": [("id", "string"), ("ts", "bigint"), ("vc", "int")],
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                 ("behavior", "string"), ("ts", "bigint")],
    "adclick": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                ("city", "string"), ("ts", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("ts", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("ts", "bigint")],
}


class RejectedLines(RuntimeError):
    """Raised in strict mode when any line of a feed is rejected."""


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def distinct_lines(df: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per ``(feed, offset)``: repeated shipments of a chunk are identical copies."""
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df.dropDuplicates(["feed", "offset"])


def parse_feed(lines: DataFrame, layout: Sequence[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """Every line with its typed fields and ``reason`` (null when the line is valid)."""
    return parse_columns(lines, layout, line_col)


def valid_rows(parsed: DataFrame, layout: Sequence[tuple[str, str]], keep: Sequence[str] = ("offset",)) -> DataFrame:
    """Typed fields of the lines without a reject reason."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *[name for name, _ in layout])


def rejected_rows(parsed: DataFrame, keep: Sequence[str] = ("feed", "offset", "line")) -> DataFrame:
    """Lines with a reject reason, kept with their text for the quarantine table."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def ingest(spark: SparkSession, folder: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects ``(feed, offset, line, reason)`` of one feed."""
    parsed = parse_feed(distinct_lines(raw_lines(spark, folder), feed), LAYOUTS[feed])
    return valid_rows(parsed, LAYOUTS[feed]), rejected_rows(parsed)


def ensure_no_rejects(rejects: DataFrame, feed: str) -> None:
    """Strict mode: fail when any line was rejected."""
    bad = rejects.limit(1).collect()
    if bad:
        raise RejectedLines(f"feed {feed}: line at offset {bad[0]['offset']} rejected: {bad[0]['reason']}")


def write_ingest(typed: DataFrame, rejects: DataFrame, out_path: str, rejects_path: str,
                 strict: bool = False, feed: str = "") -> None:
    """Write the typed table and the quarantine table as Parquet."""
    if strict:
        ensure_no_rejects(rejects, feed)
    typed.write.mode("overwrite").parquet(out_path)
    rejects.write.mode("overwrite").parquet(rejects_path)


def ingest_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Typed water-level readings from the sensor feed."""
    return ingest(spark, folder, "sensor")[0]


def ingest_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events from the behaviour feed; behaviour text is not normalised."""
    return ingest(spark, folder, "behavior")[0]


def ingest_ad_click(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks from the ad-click feed."""
    return ingest(spark, folder, "adclick")[0]


def ingest_order(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order events; the empty transaction id of create events stays ''."""
    return ingest(spark, folder, "order")[0]


def ingest_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment receipts from the receipt feed."""
    return ingest(spark, folder, "receipt")[0]


def all_feeds_checked(df: DataFrame) -> DataFrame:
    """Every line of every known feed with ``valid`` and ``reason``, in one pass over the table.

    Each feed's layout applies to its own lines, through one ``CASE`` on ``feed``. The
    table is read once, not once per feed.
    """
    checked = check_by_layout(df.select("feed", "offset", "line"), LAYOUTS, "feed")
    return checked.select("feed", "offset", "line", "reason")


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``feed, offset, reason`` of every distinct raw line.

    Lines are checked where they are read. Copies of a line are identical and get the
    same result, so duplicates are dropped afterwards, and the shuffle carries
    ``(feed, offset, reason)`` instead of the line text.
    """
    checked = all_feeds_checked(raw_lines(spark, folder)).select("feed", "offset", "reason")
    return checked.dropDuplicates(["feed", "offset"])


def raw_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every raw line of the five feeds: ``feed, offset, valid, reason``."""
    checked = checked_lines(spark, folder)
    return checked.select("feed", "offset", F.col("reason").isNull().alias("valid"), "reason")


def feed_counts(checked: DataFrame) -> DataFrame:
    """Valid and rejected line counts per feed."""
    return checked.groupBy("feed").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))


def raw_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected line counts per feed of the raw line table."""
    return feed_counts(checked_lines(spark, folder))


def raw_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: every rejected raw line with feed, offset, line and reason.

    Rejects are filtered before duplicates are dropped, so only they are shuffled.
    """
    checked = all_feeds_checked(raw_lines(spark, folder))
    return checked.where(F.col("reason").isNotNull()).dropDuplicates(["feed", "offset"])


def write_quarantine(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one typed table per feed and the rejects table under ``out``; return the counts.

    Each feed's table is written from its own parse. The counts come from the table
    check, which reads the raw lines once for all feeds.
    """
    for feed in LAYOUTS:
        typed, _ = ingest(spark, folder, feed)
        typed.write.mode("overwrite").parquet(f"{out}/{feed}")
    raw_feed_rejects(spark, folder).write.mode("overwrite").parquet(f"{out}/rejects")
    return raw_feed_counts(spark, folder)


# ---------------------------------------------------------------- whole jobs from raw lines

def set_aside(spark: SparkSession, folder: str, feeds: Sequence[str], path: str | None = None) -> None:
    """Write the malformed lines of ``feeds`` with offset, text and reason to the new folder ``path``.

    By default that is a fresh folder in shared storage, under ``report_rejects``.
    """
    lines = all_feeds_checked(raw_lines(spark, folder).where(F.col("feed").isin(*feeds)))
    rejects = lines.where(F.col("reason").isNotNull()).dropDuplicates(["feed", "offset"])
    rejects.write.parquet(path or work_path(spark, "report_rejects"))


def parsed_copies(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Valid typed rows of a feed, parsed line by line where they are read, repeated
    shipments not yet removed. The running scans drop the copies themselves, after a
    shuffle that carries typed columns instead of raw text."""
    lines = raw_lines(spark, folder).where(F.col("feed") == feed)
    return valid_rows(parse_feed(lines, LAYOUTS[feed]), LAYOUTS[feed])


def _kept_page_views(spark: SparkSession, folder: str) -> DataFrame:
    typed = parsed_copies(spark, folder, "behavior")
    return typed.where(F.col("behavior") == PAGE_VIEW)


def feed_splits(spark: SparkSession, folder: str, feeds: Sequence[str], buckets: int | None = None) -> list[float]:
    """Bucket boundaries of a running scan over feed lines, from the raw offsets alone.

    The quantile pass reads one column with the feed filter pushed into the scan,
    instead of deduplicating and parsing every line a second time.
    """
    raw = raw_lines(spark, folder).where(F.col("feed").isin(*feeds)).select("offset")
    return order_splits(raw, "offset", buckets or default_buckets(raw))


def page_view_report(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Page views of the raw behaviour feed, each with the running count labelled ``pv``."""
    set_aside(spark, folder, ["behavior"], rejects)
    views = _kept_page_views(spark, folder).select("offset")
    out = running(views, [], "offset", [Running("pv_count", "count")],
                  splits=feed_splits(spark, folder, ["behavior"]), copies=True)
    return out.select("offset", F.lit("pv").alias("label"), "pv_count")


def page_view_counter_report(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Page views of the raw behaviour feed with their bare running number."""
    set_aside(spark, folder, ["behavior"], rejects)
    views = _kept_page_views(spark, folder).select("offset")
    return running(views, [], "offset", [Running("n", "count")],
                   splits=feed_splits(spark, folder, ["behavior"]), copies=True).select("offset", "n")


def unique_visitor_report(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """On every page view of the raw feed, distinct visitors so far (users as parsed integers)."""
    set_aside(spark, folder, ["behavior"], rejects)
    views = _kept_page_views(spark, folder).select("offset", "user_id")
    return running_distinct(views, "user_id", "offset", "uv", splits=feed_splits(spark, folder, ["behavior"]),
                            copies=True)


def ad_click_report(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """For every valid click line, the running click count of its (province, ad)."""
    set_aside(spark, folder, ["adclick"], rejects)
    typed = parsed_copies(spark, folder, "adclick")
    out = running(typed.select("offset", "province", "ad_id"), ["province", "ad_id"], "offset",
                  [Running("clicks", "count")], splits=feed_splits(spark, folder, ["adclick"]), copies=True)
    return out.select("offset", "province", "ad_id", "clicks")


# Receipts sort after order lines with the same time.
_SIDE_RANK = {reconcile.ORDER_SIDE: 0, reconcile.RECEIPT_SIDE: 1}


def order_receipt_report(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Consume-once matches of the raw order and receipt feeds, each with a success message.

    Arrival order is event time, then order lines before receipts, then offset. Lines
    are parsed where they are read; repeated shipments are dropped inside the matching
    pass, whose partitioning already brings copies together.
    """
    set_aside(spark, folder, ["order", "receipt"], rejects)
    orders = parsed_copies(spark, folder, "order")
    receipts = parsed_copies(spark, folder, "receipt")
    o = orders.where(F.col("tx_id") != "").select(
        "tx_id", F.col("offset").alias("seq"), F.lit(reconcile.ORDER_SIDE).alias("side"), "ts", "order_id")
    r = receipts.select(
        "tx_id", F.col("offset").alias("seq"), F.lit(reconcile.RECEIPT_SIDE).alias("side"), "ts", "pay_channel")
    events = o.unionByName(r, allowMissingColumns=True)
    events = events.withColumn("_rank", F.when(F.col("side") == reconcile.RECEIPT_SIDE, 1).otherwise(0))
    flags = reconcile.consume_once_flags(events, order=("ts", "_rank", "seq"), copies=True)
    matches = reconcile.matches_from_flags(flags)
    return matches.select(
        "tx_id", F.col("order_seq").alias("order_offset"), F.col("receipt_seq").alias("receipt_offset"),
        "order_id", "order_ts", "pay_channel", "receipt_ts",
        match_message(F.col("order_id"), F.col("tx_id")).alias("message"))


# ---------------------------------------------------------------- text echo and field expansion

def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line unchanged: ``feed, offset, text``."""
    return distinct_lines(raw_lines(spark, folder)).select("feed", "offset", F.col("line").alias("text"))


TEXT_LINES_SQL = 'SELECT DISTINCT feed, "offset", line AS text FROM raw_lines'


def echo_text_files(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Read every text file under ``source`` line by line and write the lines unchanged to
    ``destination``, one folder per source file. Returns what was read."""
    lines = read_lines(spark, source, with_file=True).withColumnRenamed("file", "feed")
    write_lines(lines, "value", destination, partition_by=["feed"])
    return lines


def split_line_fields(row: dict):
    """Check function for row expansion: one ``(pos, field)`` per comma-separated field."""
    return enumerate(row["line"].split(","))


FIELD_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("offset", LongType()),
    StructField("pos", IntegerType()), StructField("field", StringType()),
])


def udtf_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line split into fields by a user function, one row per field."""
    lines = distinct_lines(raw_lines(spark, folder))
    return expand(lines, split_line_fields, FIELD_SCHEMA, keep=("feed", "offset"))


def split_fields_builtin(df: DataFrame) -> DataFrame:
    """The same expansion with built-in expressions, for comparison."""
    return df.select("feed", "offset", F.posexplode(split_fields(F.col("line"))).alias("pos", "field"))


# ---------------------------------------------------------------- the same results in SQL

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER"}


def _ingest_sql(feed: str) -> str:
    """SQL over ``raw_lines`` giving the valid typed rows of ``feed``."""
    layout = LAYOUTS[feed]
    fields, checks = ['"offset"'], [f"len(p) >= {len(layout)}", "line <> ''"]
    for pos, (name, dtype) in enumerate(layout, start=1):
        if dtype == "string":
            fields.append(f"p[{pos}] AS {name}")
            continue
        text = f"regexp_replace(p[{pos}], '^\\s+|\\s+$', '', 'g')"
        value = f"TRY_CAST({text} AS {_SQL_TYPES[dtype]})"
        fields.append(f"{value} AS {name}")
        checks.append(f"regexp_full_match({text}, '[+-]?[0-9]+') AND {value} IS NOT NULL")
    return (f"SELECT {', '.join(fields)} FROM (SELECT DISTINCT \"offset\", line, string_split(line, ',') AS p "
            f"FROM raw_lines WHERE feed = '{feed}') WHERE {' AND '.join(checks)}")


INGEST_SENSOR_SQL = _ingest_sql("sensor")
INGEST_USER_BEHAVIOR_SQL = _ingest_sql("behavior")
INGEST_AD_CLICK_SQL = _ingest_sql("adclick")
INGEST_ORDER_SQL = _ingest_sql("order")
INGEST_RECEIPT_SQL = _ingest_sql("receipt")

_PV_LINES = f"(SELECT \"offset\", user_id FROM ({INGEST_USER_BEHAVIOR_SQL}) WHERE behavior = 'pv')"

PAGE_VIEW_REPORT_SQL = f"""
SELECT "offset", 'pv' AS label,
       count(*) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_count
FROM {_PV_LINES}
"""

PAGE_VIEW_COUNTER_REPORT_SQL = f"""
SELECT "offset", count(*) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM {_PV_LINES}
"""

UNIQUE_VISITOR_REPORT_SQL = f"""
WITH v AS {_PV_LINES},
f AS (SELECT user_id, min("offset") AS first_offset FROM v GROUP BY user_id)
SELECT v."offset", CAST(sum(CASE WHEN f.user_id IS NOT NULL THEN 1 ELSE 0 END)
       OVER (ORDER BY v."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
FROM v LEFT JOIN f ON v."offset" = f.first_offset
"""

AD_CLICK_REPORT_SQL = f"""
SELECT "offset", province, ad_id,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM ({INGEST_AD_CLICK_SQL})
"""

UDTF_EXPAND_SQL = """
SELECT feed, "offset", CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS field
FROM (SELECT DISTINCT feed, "offset", line, string_split(line, ',') AS p FROM raw_lines)
"""

TOPIC_ECHO_SQL = """
SELECT DISTINCT "offset", line AS value, 'kafka source> ' || line AS rendered FROM raw_lines WHERE feed = 'sensor'
"""


def _feed_check_sql() -> str:
    """SQL giving every distinct raw line its feed and validity."""
    parts = []
    for feed in LAYOUTS:
        parts.append(f"SELECT '{feed}' AS feed, \"offset\" FROM ({_ingest_sql(feed)})")
    valid = " UNION ALL ".join(parts)
    return (f"SELECT d.feed, d.\"offset\", v.feed IS NOT NULL AS valid FROM "
            f"(SELECT DISTINCT feed, \"offset\" FROM raw_lines) d LEFT JOIN ({valid}) v "
            f"ON d.feed = v.feed AND d.\"offset\" = v.\"offset\"")


RAW_FEED_COUNTS_SQL = f"""
SELECT feed, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS rejected
FROM ({_feed_check_sql()}) GROUP BY feed
"""

# Consume-once over the parsed feeds, in the order (ts, order lines first, offset).
ORDER_RECEIPT_REPORT_SQL = f"""
WITH o AS (SELECT * FROM ({INGEST_ORDER_SQL}) WHERE tx_id <> ''),
r AS ({INGEST_RECEIPT_SQL}),
u AS (
  SELECT tx_id, "offset", 0 AS side, ts, order_id, CAST(NULL AS VARCHAR) AS pay_channel FROM o
  UNION ALL
  SELECT tx_id, "offset", 1 AS side, ts, CAST(NULL AS BIGINT), pay_channel FROM r),
s1 AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS p_side, lag("offset") OVER w AS p_offset,
         lag(ts) OVER w AS p_ts, lag(order_id) OVER w AS p_order_id, lag(pay_channel) OVER w AS p_pay_channel
  FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY ts, side, "offset")),
s2 AS (
  SELECT *, max(CASE WHEN p_side IS NULL OR p_side = side THEN rn END)
              OVER (PARTITION BY tx_id ORDER BY ts, side, "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
  FROM s1),
m AS (
  SELECT tx_id,
         CASE WHEN side = 1 THEN p_offset ELSE "offset" END AS order_offset,
         CASE WHEN side = 1 THEN "offset" ELSE p_offset END AS receipt_offset,
         CASE WHEN side = 1 THEN p_order_id ELSE order_id END AS order_id,
         CASE WHEN side = 1 THEN p_ts ELSE ts END AS order_ts,
         CASE WHEN side = 1 THEN pay_channel ELSE p_pay_channel END AS pay_channel,
         CASE WHEN side = 1 THEN ts ELSE p_ts END AS receipt_ts
  FROM s2 WHERE (rn - anchor) % 2 = 1)
SELECT *, 'order ' || CAST(order_id AS VARCHAR) || ' reconciled: payment ' || tx_id || ' matches its receipt'
          AS message
FROM m
"""


# ---------------------------------------------------------------- delivering results

def load_feed(spark: SparkSession, folder: str, feed: str, out: str, strict: bool = False) -> DataFrame:
    """Write a feed's typed table to ``out/typed`` and its rejects to ``out/rejects``.

    In strict mode the job fails, before writing, when any line is rejected. Returns
    one row: the feed and its valid and rejected line counts.
    """
    typed, rejects = ingest(spark, folder, feed)
    write_ingest(typed, rejects, f"{out}/typed", f"{out}/rejects", strict=strict, feed=feed)
    valid = spark.read.parquet(f"{out}/typed").count()
    rejected = spark.read.parquet(f"{out}/rejects").count()
    return spark.createDataFrame([(feed, valid, rejected)], "feed string, valid long, rejected long")


def write_page_view_lines(spark: SparkSession, folder: str, out: str) -> None:
    """One labelled text line per page view of the raw feed, ``pv> <running count>``."""
    report = page_view_report(spark, folder)
    write_lines(report.select(labelled([F.col("pv_count")], "pv").alias("text")), "text", out)
