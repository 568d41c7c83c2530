"""Traffic and marketing jobs: page views, unique visitors, channel funnels and ad clicks.

A page view is a ``user_behavior`` row whose ``behavior`` equals ``pv`` exactly. Variants
such as ``PV`` or `` pv`` and nulls are not page views. The global running counts use
the two-level scan of :mod:`rivulet.operators.scan` with no key, so the table is split
into arrival ranges rather than sent through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import layout, transforms
from rivulet.operators.scan import BUCKET, KEY, Running, default_buckets, drop_copies, order_splits, running
from rivulet.sources.tables import read_table

PAGE_VIEW = "pv"


def behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_behavior")


def page_view_rows(df: DataFrame, column: str = "behavior") -> DataFrame:
    """Rows whose behaviour is exactly ``pv``; the filter reaches the Parquet scan."""
    return transforms.filter_rows(df, transforms.equals_exactly(F.col(column), PAGE_VIEW))


def filter_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Only the page-view events, unchanged, repeats included."""
    return page_view_rows(behavior(spark, folder)).select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts")


FILTER_BEHAVIOR_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior WHERE behavior = 'pv'
"""


def filter_map(spark: SparkSession, folder: str) -> DataFrame:
    """A ``('uv', user_id)`` pair for each page view, input to visitor counting."""
    df = behavior(spark, folder)
    return transforms.tag_matching(df, transforms.equals_exactly(F.col("behavior"), PAGE_VIEW),
                                   "uv", "user_id")


FILTER_MAP_SQL = "SELECT seq, 'uv' AS tag, user_id FROM user_behavior WHERE behavior = 'pv'"


# ---------------------------------------------------------------- running counts

def running_count(df: DataFrame, order: str, out: str, keys=(), buckets: int | None = None) -> DataFrame:
    """Rows so far, in ``order``, per key (or over the whole input without keys)."""
    return running(df, list(keys), order, [Running(out, "count")], buckets)


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Running page-view count over the whole clickstream, labelled ``pv``, one row per view."""
    views = page_view_rows(behavior(spark, folder)).select("seq")
    out = running_count(views, "seq", "pv_count")
    return out.select("seq", F.lit("pv").alias("label"), "pv_count")


_GLOBAL_RUNNING = "OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

PAGE_VIEWS_SQL = f"""
SELECT seq, 'pv' AS label, count(*) {_GLOBAL_RUNNING} AS pv_count FROM user_behavior WHERE behavior = 'pv'
"""


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """The running page-view count as bare numbers 1..n."""
    views = page_view_rows(behavior(spark, folder)).select("seq")
    return running_count(views, "seq", "n").select("seq", "n")


PAGE_VIEWS_RUNNING_SQL = f"""
SELECT seq, count(*) {_GLOBAL_RUNNING} AS n FROM user_behavior WHERE behavior = 'pv'
"""


def running_distinct(df: DataFrame, user: str, order: str, out: str, buckets: int | None = None,
                     splits=None, copies: bool = False) -> DataFrame:
    """Distinct non-null ``user`` values among rows up to each row, in ``order``: one row per input row.

    A user adds one at its first row. First rows come from ``groupBy(user).min(order)``,
    which aggregates partially per task, so a crawler with a tenth of the rows is cheap.
    Each first row becomes a marker placed just before its row. A running sum of the
    markers, over the union of rows and markers, gives the count. With ``copies=True``,
    rows repeating an ``order`` value are identical copies and count once.
    """
    if splits is None:
        splits = order_splits(df, order, buckets or default_buckets(df))
    rows = df.select(F.col(order).alias("_o"), F.lit(1).alias("_emit"), F.lit(0).alias("_flag"))
    firsts = (df.where(F.col(user).isNotNull()).groupBy(user).agg(F.min(order).alias("_o"))
              .select("_o", F.lit(0).alias("_emit"), F.lit(1).alias("_flag")))
    marked = rows.unionByName(firsts)
    out_df = running(marked, [], ["_o", "_emit"], [Running(out, "sum", F.col("_flag"))], splits=splits,
                     keep_scan_columns=copies)
    if copies:
        # Copies carry flag 0, so they add nothing to the sums and the bucket totals need no
        # deduplication. They share position and sum, and are dropped after the scan within
        # its own partitioning.
        out_df = drop_copies(out_df, ["_o", "_emit"]).drop(KEY, BUCKET)
    return out_df.where("_emit = 1").select(F.col("_o").alias(order), F.col(out).cast("bigint").alias(out))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors so far on every page view, even when unchanged."""
    views = page_view_rows(behavior(spark, folder)).select("seq", "user_id")
    return running_distinct(views, "user_id", "seq", "uv")


UNIQUE_VISITORS_SQL = """
WITH v AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(seq) AS first_seq FROM v WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT v.seq, CAST(sum(CASE WHEN f.user_id IS NOT NULL THEN 1 ELSE 0 END)
       OVER (ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
FROM v LEFT JOIN f ON v.seq = f.first_seq
"""


def page_view_and_visitor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view total and exact distinct-visitor total in one aggregation."""
    views = page_view_rows(behavior(spark, folder))
    return views.agg(F.count(F.lit(1)).alias("pv_count"),
                     F.count_distinct("user_id").alias("uv_count"))


PAGE_VIEW_AND_VISITOR_TOTALS_SQL = """
SELECT count(*) AS pv_count, count(DISTINCT user_id) AS uv_count FROM user_behavior WHERE behavior = 'pv'
"""


STREAM_PAGE_VIEWS_SQL = "SELECT 'pv' AS label, count(*) AS pv_count FROM user_behavior WHERE behavior = 'pv'"

STREAM_UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv_count FROM user_behavior WHERE behavior = 'pv'"


def approx_unique_visitors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-view visitors (relative std. deviation ``rsd``).

    Sketches merge per task and across tasks, so the estimate does not depend on row
    order or partitioning, and repeated events never raise it.
    """
    views = page_view_rows(behavior(spark, folder))
    return views.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"))


# ---------------------------------------------------------------- layout of the clickstream

def rebalance(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """The clickstream spread round-robin over ``partitions`` of nearly equal size."""
    return layout.rebalance(behavior(spark, folder), partitions)


def rescale(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The clickstream merged down to fewer partitions without an exchange.

    By default halves the input's partition count (never below one).
    """
    df = behavior(spark, folder)
    if partitions is None:
        partitions = max(1, df.rdd.getNumPartitions() // 2)
    return layout.rescale(df, partitions)


REBALANCE_SQL = "SELECT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior"
RESCALE_SQL = REBALANCE_SQL


# ---------------------------------------------------------------- marketing and ads

def marketing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marketing_events")


def channel_label() -> Column:
    """``channel_behavior``; null when either part is null."""
    return F.concat(F.col("channel"), F.lit("_"), F.col("behavior"))


def channel_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of app events per (channel, behavior), one row per event.

    Grouped by both columns, so pairs with equal labels stay apart.
    """
    df = marketing(spark, folder).select("seq", "channel", "behavior")
    out = running_count(df, "seq", "events", keys=("channel", "behavior"))
    return out.select("seq", "channel", "behavior", channel_label().alias("label"), "events")


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT seq, channel, behavior, channel || '_' || behavior AS label,
       count(*) OVER (PARTITION BY channel, behavior ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS events
FROM marketing_events
"""


def channel_totals(df: DataFrame) -> DataFrame:
    """Events per (channel, behavior) with the label."""
    return (df.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))
            .select("channel", "behavior", channel_label().alias("label"), "events"))


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_clicks")


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Running click count per (province, ad), one row per click; city is ignored."""
    df = clicks(spark, folder).select("seq", "province", "ad_id")
    out = running_count(df, "seq", "clicks", keys=("province", "ad_id"))
    return out.select("seq", "province", "ad_id", "clicks")


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT seq, province, ad_id,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM ad_clicks
"""


def shuffle_random(spark: SparkSession, folder: str, partitions: int = 8, seed: int = 42) -> DataFrame:
    """Click rows spread over ``partitions`` at random, repeatably for ``seed``."""
    return layout.shuffle_random(clicks(spark, folder), partitions, seed)


SHUFFLE_RANDOM_SQL = "SELECT seq, user_id, ad_id, province, city, ts FROM ad_clicks"


AD_CLICK_TOTALS_SQL = "SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY province, ad_id"

CHANNEL_TOTALS_SQL = """
SELECT channel, behavior, channel || '_' || behavior AS label, count(*) AS events
FROM marketing_events GROUP BY channel, behavior
"""


def ad_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final click count per (province, ad): the last running row of each group."""
    return clicks(spark, folder).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def channel_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final event count per (channel, behavior) with its label."""
    return channel_totals(marketing(spark, folder))
