"""Business reports that connect events over time: credit for purchases, visits, funnels, overdue orders.

Each is a job over a folder of tables, with SQL that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import sequence
from rivulet.operators.reconcile import with_id
from rivulet.plans.clickstream import PAGE_VIEW, behavior, clicks, marketing
from rivulet.plans.payments import orders, receipts

DAY = 86_400


def ad_purchase_credit(spark: SparkSession, folder: str, within: int = DAY) -> DataFrame:
    """Each purchase with the ad that the buyer clicked last before it, at most ``within`` seconds earlier.

    One row per purchase; the click's columns are null where none counts.
    """
    purchases = behavior(spark, folder).where("behavior = 'buy'").select("seq", "user_id", "item_id", "ts")
    offers = clicks(spark, folder).where("ad_id IS NOT NULL").select("user_id", "ts", "seq", "ad_id")
    credited = sequence.latest_before(purchases, offers, "user_id", "ts", within)
    return credited.select("seq", "user_id", "item_id", "ts", F.col("found.seq").alias("click_seq"), "found.ad_id", F.col("found.ts").alias("click_ts"))


AD_PURCHASE_CREDIT_SQL = f"""
WITH p AS (SELECT seq, user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
c AS (SELECT user_id, ad_id, ts, seq FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL),
best AS (
  SELECT p.seq, max({{'ts': c.ts, 'seq': c.seq, 'ad_id': c.ad_id}}) AS click
  FROM p JOIN c ON c.user_id = p.user_id AND c.ts BETWEEN p.ts - {DAY} AND p.ts GROUP BY p.seq)
SELECT p.seq, p.user_id, p.item_id, p.ts, click.seq AS click_seq, click.ad_id AS ad_id, click.ts AS click_ts
FROM p LEFT JOIN best USING (seq)
"""


def visit_report(spark: SparkSession, folder: str, pause: int = 1800) -> DataFrame:
    """The visits of every shop user: begin, end, events, page views and purchases. A longer ``pause`` ends a visit."""
    sums = {name: (F.col("behavior").eqNullSafe(value)).cast("bigint") for name, value in (("page_views", PAGE_VIEW), ("purchases", "buy"))}
    found = sequence.visits(behavior(spark, folder), "user_id", "ts", pause, sums)
    return found.select("user_id", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "events", "page_views", "purchases")


VISIT_REPORT_SQL = """
WITH b AS (
  SELECT user_id, ts, behavior, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
  FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (
  SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""


def order_timeout_report(spark: SparkSession, folder: str, allowed: int = 600) -> DataFrame:
    """Orders without a payment within ``allowed`` seconds of their creation, judged at the table's latest time.

    ``late_pay_ts`` is the first payment after the deadline, null if there is none.
    """
    events = orders(spark, folder)
    present = events.agg(F.max("ts")).first()[0]
    kind = F.lower("event_type")
    times = events.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(F.when(kind == "create", F.col("ts"))).alias("create_ts"), F.min(F.when(kind == "pay", F.col("ts"))).alias("late_pay_ts"))
    due = times.withColumn("deadline_ts", F.col("create_ts") + allowed)
    # The first payment tells: if it is late, all are.
    overdue = (F.col("deadline_ts") < F.lit(present)) & (F.col("late_pay_ts").isNull() | (F.col("late_pay_ts") > F.col("deadline_ts")))
    return due.where(overdue).select("order_id", "create_ts", "deadline_ts", "late_pay_ts")


ORDER_TIMEOUT_REPORT_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (lower(event_type) = 'create') AS create_ts, min(ts) FILTER (lower(event_type) = 'pay') AS pay_ts
  FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, create_ts, create_ts + 600 AS deadline_ts, pay_ts AS late_pay_ts FROM o
WHERE create_ts + 600 < (SELECT max(ts) FROM order_events) AND (pay_ts IS NULL OR pay_ts > create_ts + 600)
"""

INSTALL_STEPS = ("download", "install", "uninstall")


def channel_install_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per acquisition channel, the users who downloaded the app, then installed it, then removed it."""
    events = marketing(spark, folder).where("channel IS NOT NULL")
    step = F.array_position(F.array(*map(F.lit, INSTALL_STEPS)), F.col("behavior")) - 1
    users = sequence.reached_steps(events.where("user_id IS NOT NULL"), ["channel", "user_id"], "ts", F.when(step >= 0, step), len(INSTALL_STEPS))
    # Every channel has a row, also those without such users.
    channels = events.select("channel").distinct().withColumn("reached", F.lit(0))
    counts = users.select("channel", "reached").unionByName(channels).groupBy("channel").agg(
        *[F.count_if(F.col("reached") > n).alias(name) for n, name in enumerate(("downloaded", "installed", "removed"))])
    return counts.withColumn("install_rate", F.when(F.col("downloaded") > 0, F.col("installed") / F.col("downloaded")))


CHANNEL_INSTALL_FUNNEL_SQL = """
WITH e AS (SELECT * FROM marketing_events WHERE channel IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT channel, user_id, min(ts) AS t FROM e WHERE behavior = 'download' GROUP BY ALL),
i AS (SELECT channel, user_id, min(e.ts) AS t FROM e JOIN d USING (channel, user_id) WHERE behavior = 'install' AND e.ts >= d.t GROUP BY ALL),
u AS (SELECT channel, user_id, min(e.ts) AS t FROM e JOIN i USING (channel, user_id) WHERE behavior = 'uninstall' AND e.ts >= i.t GROUP BY ALL),
c AS (SELECT DISTINCT channel FROM marketing_events WHERE channel IS NOT NULL),
n AS (SELECT channel, (SELECT count(*) FROM d WHERE d.channel = c.channel) AS downloaded,
             (SELECT count(*) FROM i WHERE i.channel = c.channel) AS installed,
             (SELECT count(*) FROM u WHERE u.channel = c.channel) AS removed FROM c)
SELECT *, installed / nullif(downloaded, 0) AS install_rate FROM n
"""


def province_ad_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Which ads the users of each province click, against users everywhere; people count once, not clicks.

    ``affinity`` above 1 means that the ad is clicked by a larger share of the province's users than of all.
    """
    names = ["province", "ad_id", "user_id"]
    seen = clicks(spark, folder).select(*names).dropna().distinct()
    # Each person once for every ad in a province, every province, every ad, and once in all.
    levels = [names, ["province", "user_id"], ["ad_id", "user_id"], ["user_id"]]
    people = seen.groupingSets([[F.col(c) for c in level] for level in levels], *names).agg(F.grouping_id().alias("level"))
    counts = people.groupBy("level", "province", "ad_id").agg(F.count(F.lit(1)).alias("people"))
    # Bits of the level: province (4) and ad (2) are set where they are left out.
    here = counts.where("level = 0").select("province", "ad_id", F.col("people").alias("users"))
    in_province = counts.where("level = 2").select("province", F.col("people").alias("in_province"))
    of_ad = counts.where("level = 4").select("ad_id", F.col("people").alias("of_ad"))
    everyone = counts.where("level = 6").select("people").scalar()
    share = F.col("users") / F.col("in_province")
    rank = F.row_number().over(Window.partitionBy("province").orderBy(F.col("users").desc(), "ad_id"))
    return here.join(in_province, "province").join(of_ad, "ad_id").select(
        "province", "ad_id", "users", share.alias("share"), (share / (F.col("of_ad") / everyone)).alias("affinity"), rank.cast("bigint").alias("rank"))


PROVINCE_AD_PREFERENCES_SQL = """
WITH c AS (SELECT DISTINCT province, ad_id, user_id FROM ad_clicks WHERE province IS NOT NULL AND ad_id IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT province, count(DISTINCT user_id) AS n FROM c GROUP BY province),
a AS (SELECT ad_id, count(DISTINCT user_id) AS n FROM c GROUP BY ad_id),
u AS (SELECT province, ad_id, count(*) AS users FROM c GROUP BY province, ad_id)
SELECT province, ad_id, users, users / p.n AS share, (users / p.n) / (a.n / (SELECT count(DISTINCT user_id) FROM c)) AS affinity,
       row_number() OVER (PARTITION BY province ORDER BY users DESC, ad_id) AS rank
FROM u JOIN p USING (province) JOIN a USING (ad_id)
"""


def order_funnel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the times of creation, payment and receipt, and the seconds between them; null where one is missing."""
    kind, events = F.lower("event_type"), orders(spark, folder).where("order_id IS NOT NULL")
    times = events.groupBy("order_id").agg(
        F.min(F.when(kind == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(kind == "pay", F.struct("ts", "seq", "tx_id"))).alias("pay"))
    # An order without payment, or with one that has no id, still has its row.
    paid = times.withColumn("tx_id", F.when(F.col("pay.tx_id") != "", F.col("pay.tx_id")))
    received = with_id(receipts(spark, folder)).groupBy("tx_id").agg(F.min("ts").alias("receipt_ts"))
    return paid.join(received, "tx_id", "left").select(
        "order_id", "create_ts", F.col("pay.ts").alias("pay_ts"), "receipt_ts",
        (F.col("pay.ts") - F.col("create_ts")).alias("create_to_pay"), (F.col("receipt_ts") - F.col("pay.ts")).alias("pay_to_receipt"))


ORDER_FUNNEL_TIMES_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (lower(event_type) = 'create') AS create_ts,
         min({'ts': ts, 'seq': seq, 'tx_id': tx_id}) FILTER (lower(event_type) = 'pay') AS pay
  FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts FROM payment_receipts WHERE tx_id <> '' GROUP BY tx_id)
SELECT order_id, create_ts, pay.ts AS pay_ts, receipt_ts, pay.ts - create_ts AS create_to_pay, receipt_ts - pay.ts AS pay_to_receipt
FROM o LEFT JOIN r ON r.tx_id = o.pay.tx_id
"""
