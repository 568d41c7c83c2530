"""Reports on what people click and open: billable ad clicks, retention by channel, hot items, next items.

Each is a job over a folder of tables, with SQL that states its result. People are counted once wherever a
report speaks of users or visitors. Row order has no effect, except between views of the same second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import default_buckets
from rivulet.operators.sequence import next_rows, slot
from rivulet.plans.clickstream import behavior, clicks, marketing, page_view_rows
from rivulet.session import work_path

DAY = 86_400


def clicks_by_user(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Each user's clicks on an ad in a day, and how many of them are over ``limit`` and refused."""
    usable = clicks(spark, folder).select("user_id", "ad_id", "ts").dropna()
    counts = usable.groupBy("ad_id", slot("ts", DAY).alias("day"), "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.withColumn("refused", F.greatest(F.col("clicks") - limit, F.lit(0)))


def ad_click_billing(spark: SparkSession, folder: str, limit: int = 20, blocked: str | None = None) -> DataFrame:
    """Per ad and day, the clicks that may be billed: at most ``limit`` of each user.

    The users with refused clicks are written to the new folder ``blocked``, one row per user, ad and day. By
    default that is a fresh folder in shared storage.
    """
    users = clicks_by_user(spark, folder, limit)
    users.where("refused > 0").select("ad_id", "day", "user_id", "refused").write.parquet(blocked or work_path(spark, "blocked_users"))
    return users.groupBy("ad_id", "day").agg(
        F.sum("clicks").alias("clicks"), F.sum(F.col("clicks") - F.col("refused")).alias("billed"),
        F.sum("refused").alias("refused"), F.count_if(F.col("refused") > 0).alias("blocked_users"))


AD_CLICK_BILLING_SQL = f"""
WITH u AS (
  SELECT ad_id, CAST(floor(ts / {DAY}) AS BIGINT) AS day, user_id, count(*) AS n FROM ad_clicks
  WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT ad_id, day, sum(n) AS clicks, sum(least(n, 20)) AS billed, sum(greatest(n - 20, 0)) AS refused,
       count(*) FILTER (n > 20) AS blocked_users
FROM u GROUP BY ad_id, day
"""


def channel_retention_report(spark: SparkSession, folder: str, days: int = 6) -> DataFrame:
    """Per acquisition channel, the share of its app users who are active in the shop 0 to ``days`` days after installing.

    A user belongs to the channel of their first install. Users whose day lies after the last day of the
    clickstream are not counted for it, as nobody can know yet.
    """
    installs = marketing(spark, folder).where("behavior = 'install'").select("user_id", "channel", "ts", "seq").dropna()
    first = installs.withColumn("day", slot("ts", DAY * 1000)).groupBy("user_id").agg(
        F.min_by(F.struct("channel", "day"), F.struct("ts", "seq")).alias("first"))
    users = first.select("user_id", "first.channel", F.col("first.day").alias("day_0"))
    seen = behavior(spark, folder).select("user_id", "ts").dropna().select("user_id", slot("ts", DAY).alias("day"))
    after = (F.col("day") - F.col("day_0")).cast("int")
    active = (seen.distinct().join(users, "user_id").where((F.col("day") - F.col("day_0")).between(0, days))
              .groupBy("channel", after.alias("day_after")).agg(F.count(F.lit(1)).alias("active")))
    # Summed by first day before a row is made for every day after it.
    known = F.col("day_0") + F.col("day_after") <= seen.select(F.max("day")).scalar()
    followed = users.groupBy("channel", "day_0").agg(F.count(F.lit(1)).alias("n")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_after")).groupBy("channel", "day_after").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("users"))
    both = followed.join(active, ["channel", "day_after"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return both.select("channel", "day_after", "users", "active", F.when(F.col("users") > 0, F.col("active") / F.col("users")).alias("rate"))


CHANNEL_RETENTION_REPORT_SQL = f"""
WITH u AS (
  SELECT user_id, arg_min({{'channel': channel, 'day': CAST(floor(ts / {DAY * 1000}) AS BIGINT)}}, {{'ts': ts, 'seq': seq}}) AS f
  FROM marketing_events WHERE behavior = 'install' AND user_id IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
b AS (SELECT DISTINCT user_id, CAST(floor(ts / {DAY}) AS BIGINT) AS day FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT u.user_id, f.channel AS channel, f.day + d AS day, CAST(d AS INTEGER) AS day_after FROM u, range(7) r(d)),
n AS (SELECT channel, day_after, count(*) FILTER (g.day <= (SELECT max(day) FROM b)) AS users, count(b.user_id) AS active
      FROM g LEFT JOIN b ON b.user_id = g.user_id AND b.day = g.day GROUP BY channel, day_after)
SELECT *, active / nullif(users, 0) AS rate FROM n
"""


def hot_items_report(spark: SparkSession, folder: str, length: int = 3600, step: int = 300, items: int = 10) -> DataFrame:
    """The ``items`` items with most visitors in every window of ``length`` seconds, a window starting every ``step``.

    Windows overlap, but no view is copied into each of them. A visitor's views are summed up per step. A
    step then adds the visitor only to the windows that their step before doesn't lie in. Only the
    sums per item and step are handed on to the windows. They are dealt out by item and stretch of time before
    they are copied into windows, so the copies stay where they are made.
    """
    if step <= 0 or length % step:
        raise ValueError(f"windows of {length} seconds can't be made of whole steps of {step}")
    spans = length // step
    views = page_view_rows(behavior(spark, folder)).select("user_id", "item_id", "ts").dropna()
    visits = views.groupBy("item_id", "user_id", slot("ts", step).alias("slot")).agg(F.count(F.lit(1)).alias("views"))
    before = F.lag("slot").over(Window.partitionBy("item_id", "user_id").orderBy("slot"))
    # The latest windows that the visitor is new to.
    new = F.least(F.lit(spans), F.coalesce(F.col("slot") - before, F.lit(spans))).cast("int")
    sums = visits.withColumn("new", new).groupBy("item_id", "slot", "new").agg(F.count(F.lit(1)).alias("visitors"), F.sum("views").alias("views"))
    # Only sums near the start of a stretch also lie in windows of the one before.
    width = 12 * spans
    stretches = F.explode(F.sequence(slot("first", width), slot("slot", width))).alias("stretch")
    dealt = sums.withColumn("first", F.col("slot") - (spans - 1)).select("*", stretches)
    # In twice as many parts as other shuffles, as they grow when sums become windows. Parts of a fixed number aren't merged first.
    dealt = dealt.repartition(2 * default_buckets(sums), "item_id", "stretch")
    copies = dealt.select("*", F.explode(F.sequence("first", "slot")).alias("window")).where(slot("window", width) == F.col("stretch"))
    windows = copies.groupBy("item_id", "stretch", (F.col("window") * step).alias("window_start")).agg(
        F.sum(F.when(F.col("slot") - F.col("window") < F.col("new"), F.col("visitors")).otherwise(0)).alias("visitors"),
        F.sum("views").alias("page_views"))
    best = Window.partitionBy("window_start").orderBy(F.col("visitors").desc(), F.col("page_views").desc(), "item_id")
    return windows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= items).select(
        "window_start", F.col("rank").cast("bigint").alias("rank"), "item_id", "visitors", "page_views")


HOT_ITEMS_REPORT_SQL = """
WITH w AS (
  SELECT CAST((floor(ts / 300) - k) * 300 AS BIGINT) AS window_start, item_id, count(DISTINCT user_id) AS visitors, count(*) AS page_views
  FROM user_behavior, range(12) r(k)
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY visitors DESC, page_views DESC, item_id) AS rank,
       item_id, visitors, page_views
FROM w QUALIFY rank <= 10
"""


def next_item_report(spark: SparkSession, folder: str, within: int = 1800, items: int = 10) -> DataFrame:
    """For every item, the ``items`` items that most of its visitors open next, at most ``within`` seconds later.

    ``share`` is their part of the visitors who went on from the item to any other.
    """
    views = page_view_rows(behavior(spark, folder)).select("user_id", "item_id", "ts", "seq").dropna()
    steps = next_rows(views, "user_id", ["ts", "seq"], "item_id", within).where("item_id <> next_item_id")
    # Each person once for every step, and once, without a next item, for every item they left.
    either = F.explode(F.array("next_item_id", F.lit(None))).alias("next_item_id")
    people = steps.select("item_id", "user_id", either).distinct()
    visitors = people.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("visitors"))
    # The people who left an item come before its next items.
    best = Window.partitionBy("item_id").orderBy(F.col("next_item_id").isNotNull(), F.col("visitors").desc(), "next_item_id")
    top = visitors.withColumn("place", F.row_number().over(best)).where(F.col("place") <= items + 1)
    shares = top.withColumn("share", F.col("visitors") / F.first("visitors").over(best)).where("next_item_id IS NOT NULL")
    return shares.select("item_id", "next_item_id", "visitors", "share", (F.col("place") - 1).cast("bigint").alias("rank"))


NEXT_ITEM_REPORT_SQL = """
WITH v AS (
  SELECT user_id, item_id, ts, lead(item_id) OVER u AS next_item_id, lead(ts) OVER u - ts AS pause
  FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT * FROM v WHERE next_item_id <> item_id AND pause <= 1800),
n AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS visitors FROM s GROUP BY ALL),
a AS (SELECT item_id, count(DISTINCT user_id) AS people FROM s GROUP BY ALL)
SELECT item_id, next_item_id, visitors, visitors / people AS share,
       row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, next_item_id) AS rank
FROM n JOIN a USING (item_id) QUALIFY rank <= 10
"""
