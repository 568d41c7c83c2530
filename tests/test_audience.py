"""Reports on clicks and views: equal to their SQL, and to brute force where users are hot and times tie."""

import os
import random

import pytest

from rivulet.operators.sequence import next_rows
from rivulet.plans import audience
from tests.helpers import diff, duck

CASES = {
    "ad_click_billing": (audience.ad_click_billing, audience.AD_CLICK_BILLING_SQL),
    "channel_retention_report": (audience.channel_retention_report, audience.CHANNEL_RETENTION_REPORT_SQL),
    "hot_items_report": (audience.hot_items_report, audience.HOT_ITEMS_REPORT_SQL),
    "next_item_report": (audience.next_item_report, audience.NEXT_ITEM_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    problem = diff(fn(spark, folder), duck(folder), sql)
    assert problem is None, problem


def test_blocked_users_add_up_to_the_refused_clicks(spark, scratch):
    rows = [(i, 1, 7, 10 + i) for i in range(5)] + [(5, 2, 7, 11), (6, 1, 7, -1), (7, None, 7, 1), (8, 1, None, 1)]
    spark.createDataFrame(rows, "seq long, user_id long, ad_id long, ts long").write.parquet(f"{scratch}/ad_clicks.parquet")
    billed = audience.ad_click_billing(spark, scratch, limit=2, blocked=f"{scratch}/blocked")
    assert sorted(map(tuple, billed.collect())) == [(7, -1, 1, 1, 0, 0), (7, 0, 6, 3, 3, 1)]
    assert list(map(tuple, spark.read.parquet(f"{scratch}/blocked").collect())) == [(7, 0, 1, 3)]


def test_hot_items_equal_brute_force(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(4), rng.choice([None, *range(-30, 60)]), rng.choice(["pv", "pv", "PV"])) for _ in range(300)]
    spark.createDataFrame(rows, "user_id long, item_id long, ts long, behavior string").write.parquet(f"{scratch}/user_behavior.parquet")
    usable = [r for r in rows if None not in r and r[3] == "pv"]
    want = []
    for start in range(-60, 60, 5):
        seen = [(u, i) for u, i, ts, _ in usable if start <= ts < start + 15]
        ranked = sorted({i for _, i in seen}, key=lambda i: (-len({u for u, j in seen if j == i}), -sum(j == i for _, j in seen), i))
        want += [(start, n, i, len({u for u, j in seen if j == i}), sum(j == i for _, j in seen)) for n, i in enumerate(ranked[:2], 1)]
    assert sorted(map(tuple, audience.hot_items_report(spark, scratch, 15, 5, 2).collect())) == want
    with pytest.raises(ValueError):
        audience.hot_items_report(spark, scratch, 10, 3)


def test_hot_items_are_dealt_out_before_they_are_copied_into_windows(spark, data_dir):
    plan = audience.hot_items_report(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    later, copied, _ = plan.partition("Generate explode")
    # Above the copies, only the best of each part of a window move.
    assert copied and later.count("Exchange") == 1
    assert later.index("Exchange") < later.index("WindowGroupLimit", later.index("Exchange"))


@pytest.mark.parametrize("within", [0, 1, 6])
def test_next_rows_equal_brute_force(spark, within):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(-40, 80)]), n, rng.randrange(9)) for n in range(150)]
    found = next_rows(spark.createDataFrame(rows, "user long, ts long, seq long, item long"), "user", ["ts", "seq"], "item", within)
    want = []
    for user in (1, 2):
        mine = sorted((ts, seq, item) for u, ts, seq, item in rows if u == user and ts is not None)
        want += [(user, a[2], b[2]) for a, b in zip(mine, mine[1:]) if b[0] - a[0] <= within]
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("buckets", [1, 2, 50])
def test_next_rows_are_the_same_for_hot_and_other_keys(spark, buckets):
    rng = random.Random(6)
    # Repeated rows, null values and equal times; user 1 has most rows.
    rows = 2 * [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(-20, 20)]), rng.randrange(3), rng.choice([None, 4, 5])) for _ in range(90)]
    found = next_rows(spark.createDataFrame(rows, "user long, ts long, seq long, item long"), "user", ["ts", "seq"], "item", 2, buckets)
    want = []
    for user in (1, 2, 3):
        mine = sorted((ts, seq, item or 0) for u, ts, seq, item in rows if u == user and ts is not None)
        want += [(user, a[2], b[2]) for a, b in zip(mine, mine[1:]) if b[0] - a[0] <= 2]
    assert sorted((u, a or 0, b or 0) for u, a, b in found.collect()) == sorted(want)


def test_next_items_read_and_deal_out_views_once(spark, scratch):
    # No user has many of the views.
    rows = [(n, n % 97, n % 5, n // 97, "pv") for n in range(970)]
    spark.createDataFrame(rows, "seq long, user_id long, item_id long, ts long, behavior string").write.parquet(f"{scratch}/user_behavior.parquet")
    plan = audience.next_item_report(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    # By user, by step and by item.
    assert plan.count("Exchange") == 3
