"""Layout operators keep every row; JSON exports render compact objects in arrival order."""

import json
import os

from pyspark.sql import functions as F

from rivulet.functions.json import json_object
from rivulet.operators import layout
from rivulet.plans import clickstream, sensors


def test_rebalance_is_even_despite_hot_key(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = clickstream.rebalance(spark, folder, partitions=6)
    sizes = [r["count"] for r in layout.partition_sizes(out).collect()]
    inputs = clickstream.behavior(spark, folder).rdd.getNumPartitions()
    assert len(sizes) == 6
    assert max(sizes) - min(sizes) <= inputs
    assert out.count() == clickstream.behavior(spark, folder).count()


def test_rescale_merges_without_exchange(spark, data_dir):
    df = clickstream.behavior(spark, os.path.join(data_dir, "sf0.01")).repartition(6)
    out = layout.rescale(df, 3)

    def exchanges(frame):
        return frame._jdf.queryExecution().sparkPlan().toString().count("Exchange")

    assert exchanges(out) == exchanges(df) == 1
    assert "Coalesce" in out._jdf.queryExecution().sparkPlan().toString()
    assert out.rdd.getNumPartitions() == 3
    assert out.count() == df.count()


def test_shuffle_random_is_repeatable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")

    def placement(seed):
        out = clickstream.shuffle_random(spark, folder, partitions=5, seed=seed)
        return dict(out.select("seq", F.spark_partition_id().alias("p")).collect())

    first, again, other = placement(7), placement(7), placement(8)
    assert first == again and first != other
    assert set(first.values()) == set(range(5))


def test_json_object_leaves_out_nulls_and_keeps_text(spark):
    # made-up readings with a null level, a quote and non-ASCII text
    df = spark.createDataFrame([("ws_1", 1780272000000, 74), ('ws_"ä"', None, None)], "id string, ts long, vc int")
    texts = [r[0] for r in df.select(json_object()).collect()]
    assert texts[0] == '{"id":"ws_1","ts":1780272000000,"vc":74}'
    assert json.loads(texts[1]) == {"id": 'ws_"ä"'} and "ä" in texts[1]


def test_chunked_json_covers_every_reading_once(spark):
    rows = [(s, "hot" if s % 3 else "cold", s * 10, s if s % 5 else None) for s in range(1, 251)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    out = sensors.chunked_json(df, ["id"], 40).collect()
    seen = []
    for r in out:
        items = json.loads(r.json)
        assert len(items) == r.n <= 40
        seen.extend((r.id, r.chunk_no, i["ts"]) for i in items)
    assert len(seen) == 250
    hot = [ts for key, _, ts in sorted(seen) if key == "hot"]
    assert hot == sorted(hot)


def test_latest_json_takes_greatest_seq(spark):
    df = spark.createDataFrame([(1, "a", 1, 5), (3, "a", 2, 6), (2, "a", 3, 7)], "seq long, id string, ts long, vc int")
    row = sensors.latest_json(df).collect()[0]
    assert json.loads(row.json) == {"id": "a", "ts": 2, "vc": 6}
