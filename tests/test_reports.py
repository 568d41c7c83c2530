"""The business reports: equal to their SQL on the given tables, and to brute force where ties and hot users matter."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import sequence
from rivulet.plans import reports
from tests.helpers import diff, duck

CASES = {
    "ad_purchase_credit": (reports.ad_purchase_credit, reports.AD_PURCHASE_CREDIT_SQL),
    "visit_report": (reports.visit_report, reports.VISIT_REPORT_SQL),
    "order_timeout_report": (reports.order_timeout_report, reports.ORDER_TIMEOUT_REPORT_SQL),
    "channel_install_funnel": (reports.channel_install_funnel, reports.CHANNEL_INSTALL_FUNNEL_SQL),
    "province_ad_preferences": (reports.province_ad_preferences, reports.PROVINCE_AD_PREFERENCES_SQL),
    "order_funnel_times": (reports.order_funnel_times, reports.ORDER_FUNNEL_TIMES_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    problem = diff(fn(spark, folder), duck(folder), sql)
    assert problem is None, problem


def users(rng, n):
    return [rng.choice([1, 1, 1, 2, 3, None]) for _ in range(n)]


@pytest.mark.parametrize("buckets", [1, 5])
def test_latest_before_equals_brute_force(spark, buckets):
    rng = random.Random(1)
    left = [(i, u, rng.choice([None, *range(-5, 60)]), "x") for i, u in enumerate(users(rng, 150))]
    right = [(i, u, rng.choice([None, *range(-5, 60)]), rng.choice([None, 7, 8])) for i, u in enumerate(users(rng, 60))]
    offers = spark.createDataFrame(right, "seq long, user long, ts long, ad long")
    found = sequence.latest_before(spark.createDataFrame(left, "seq long, user long, ts long, found_in string"), offers, "user", "ts", 9, buckets=buckets)
    want = {}
    for seq, user, ts, _ in left:
        near = [(t, s, a) for s, u, t, a in right if None not in (user, ts, t) and u == user and ts - 9 <= t <= ts]
        want[seq] = max(near, key=lambda x: x[:2], default=None)
    assert {r.seq: r.found and tuple(r.found) for r in found.collect()} == want
    assert found.count() == len(left)


@pytest.mark.parametrize("pause", [0, 1, 7])
def test_visits_equal_brute_force(spark, pause):
    rng = random.Random(2)
    rows = [(u, rng.choice([None, *range(-60, 200, 2), *range(300, 310)]), rng.choice([None, 1, 5])) for u in users(rng, 200)]
    found = sequence.visits(spark.createDataFrame(rows, "user long, ts long, v long"), "user", "ts", pause, {"total": F.coalesce("v", F.lit(0))})
    want = []
    for user in (1, 2, 3):
        visit = None
        for ts, v in sorted((t, v or 0) for u, t, v in rows if u == user and t is not None):
            if visit is None or ts - visit[2] > pause:
                visit = [user, ts, ts, 0, 0]
                want.append(visit)
            visit[2], visit[3], visit[4] = ts, visit[3] + 1, visit[4] + v
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want))


@pytest.mark.parametrize("buckets", [1, 4])
def test_reached_steps_equal_brute_force(spark, buckets):
    rng = random.Random(3)
    rows = [("a", u, rng.choice([None, *range(8)]), rng.choice([None, 0, 1, 2])) for u in [rng.randrange(40) for _ in range(150)] + [99] * 80]
    df = spark.createDataFrame(rows, "channel string, user long, ts long, step int")
    found = sequence.reached_steps(df, ["channel", "user"], "ts", F.col("step"), 3, buckets)
    want = {}
    for user in {u for _, u, t, s in rows if None not in (t, s)}:
        at, reached = float("-inf"), 0
        while times := [t for _, u, t, s in rows if u == user and s == reached and t is not None and t >= at]:
            at, reached = min(times), reached + 1
        want[user] = reached
    assert {r.user: r.reached for r in found.collect()} == want
