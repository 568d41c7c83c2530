"""Feeds that count their lines on their own, times near the 64-bit limit, and hot ids in bounded joins."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from rivulet.operators.reconcile import match_within
from rivulet.plans.feeds import order_receipt_report
from rivulet.plans.sensors import latest_json
from rivulet.sources.custom import _max_offset, read_feed_lines


def _land(folder, name, rows):
    pq.write_table(pa.table({"feed": [r[0] for r in rows], "offset": pa.array([r[1] for r in rows], pa.int64()),
                             "line": [r[2] for r in rows]}), f"{folder}/{name}.parquet")


def test_feed_position_ignores_other_feeds(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    _land(landing, "a", [("sensor", i, f"s{i}") for i in range(10)] + [("behavior", i, f"b{i}") for i in range(100)])

    def drain():
        lines = read_feed_lines(spark, landing, "sensor")
        lines.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(out).awaitTermination()

    assert _max_offset(landing, "sensor", None) == 9
    drain()
    _land(landing, "b", [("sensor", i, f"s{i}") for i in range(10, 20)])
    drain()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == list(range(20))


def test_report_takes_times_near_the_limit(spark, scratch):
    late = 2 ** 63 - 5
    _land(scratch, "raw_lines", [("order", 0, f"1,pay,t1,{late}"), ("receipt", 0, f"t1,card,{late}")])
    rows = order_receipt_report(spark, scratch).collect()
    assert [(r.tx_id, r.order_ts, r.receipt_ts) for r in rows] == [("t1", late, late)]


def test_time_bounded_match_equals_comparing_all(spark):
    times = [(i, t) for i, t in enumerate([-7, -3, 0, 1, 4, 5, 9, 10, 11, 30])]
    orders = spark.createDataFrame([(i, i, "pay", "t", t) for i, t in times], "seq long, order_id long, event_type string, tx_id string, ts long")
    receipts = spark.createDataFrame([(100 + i, "t", "card", t) for i, t in times], "seq long, tx_id string, pay_channel string, ts long")
    for bound in (0, 1, 5):
        found = sorted((r.order_seq, r.receipt_seq - 100) for r in match_within(orders, receipts, bound).collect())
        assert found == sorted((i, j) for i, a in times for j, b in times if abs(a - b) <= bound)


def test_latest_reading_uses_hash_aggregation(spark):
    df = spark.createDataFrame([("a", 1, 5, 7), ("a", 2, None, 8)], "id string, seq long, ts long, vc int")
    latest = latest_json(df)
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()
    assert [r.json for r in latest.collect()] == ['{"id":"a","vc":8}']
