"""The two-level running scan equals a direct running window, whatever the bucket count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running


def all_kinds():
    return [
        Running("n", "count"),
        Running("s", "sum", F.col("v")),
        Running("lo", "min", F.col("v")),
        Running("hi", "max", F.col("v")),
        Running("f", "first", F.col("v")),
        Running("p", "prev", F.col("v")),
    ]


def direct(df, keys):
    w = Window.partitionBy(*keys).orderBy("seq") if keys else Window.orderBy("seq")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("seq", F.count(F.lit(1)).over(frame).alias("n"), F.sum("v").over(frame).alias("s"),
                     F.min("v").over(frame).alias("lo"), F.max("v").over(frame).alias("hi"),
                     F.first("v").over(frame).alias("f"), F.lag("v").over(w).alias("p"))


def make_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10 * n), n):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        value = rng.choice([None, rng.randint(-50, 50)])
        rows.append((seq, key, value))
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("keys", [["k"], []])
def test_running_equals_window(spark, buckets, keys):
    df = spark.createDataFrame(make_rows(buckets), "seq long, k string, v int")
    got = running(df, keys, "seq", all_kinds(), buckets=buckets).select("seq", "n", "s", "lo", "hi", "f", "p")
    want = direct(df, keys)
    assert sorted(got.collect()) == sorted(want.collect())


def test_null_key_is_its_own_group(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "x", 1), (3, None, 1)], "seq long, k string, v int")
    got = {r.seq: r.n for r in running(df, ["k"], "seq", [Running("n", "count")], buckets=2).collect()}
    assert got == {1: 1, 2: 1, 3: 2}


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, k string, v int")
    assert running(df, ["k"], "seq", [Running("n", "count")]).count() == 0


def test_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame(make_rows(7), "seq long, k string, v int")
    plan = running(df, [], "seq", [Running("n", "count")], buckets=4)._jdf.queryExecution().executedPlan().toString()
    # The raw rows are exchanged by bucket. Only the bucket totals, one row per bucket, meet in
    # one partition, and only after aggregation.
    assert "Exchange hashpartitioning(_scan_bucket" in plan
    single = plan.index("Exchange SinglePartition")
    assert "HashAggregate" in plan[single:] or "SortAggregate" in plan[single:]


def test_hot_key_is_spread_over_tasks(spark):
    # one key holds a third of the rows; no task may hold it whole
    rows = [(s, "hot" if s % 3 == 0 else f"k{s % 500}", 1) for s in range(6000)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running(df, ["k"], "seq", [Running("n", "count")], buckets=8)
    placed = out.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert placed >= 4
    want = {s: s // 3 + 1 for s in range(0, 6000, 3)}
    assert {r.seq: r.n for r in out.where("k = 'hot'").collect()} == want
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan


def test_cold_keys_skip_the_prefix(spark):
    rows = [(s, f"k{s % 50}", 1) for s in range(1000)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running(df, ["k"], "seq", [Running("n", "count")], buckets=4)
    assert {r.seq: r.n for r in out.collect()} == {s: s // 50 + 1 for s in range(1000)}


def test_large_prefix_tables_are_joined_without_broadcast(spark, monkeypatch):
    from rivulet.operators import scan
    monkeypatch.setattr(scan, "BROADCAST_PAIRS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(s, "hot" if s % 2 else f"k{s % 7}", s % 5) for s in range(2000)]
        df = spark.createDataFrame(rows, "seq long, k string, v int")
        got = running(df, ["k"], "seq", all_kinds(), buckets=6).select("seq", "n", "s", "lo", "hi", "f", "p")
        assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(got.collect()) == sorted(direct(df, ["k"]).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
