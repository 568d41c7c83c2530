"""The stored sensor table: merges in one step, reruns and replays that change nothing, and refused rows kept."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import feeds, sensors
from rivulet.sinks.stored import StoredTable


def rows_of(table):
    return sorted(tuple(r) for r in table.read().select("id", "ts", "vc").collect())


def test_merge_touches_only_the_days_it_has_rows_of(spark, scratch):
    day = sensors.DAY_MS
    start = spark.createDataFrame([("a", 1, 1), ("a", day + 1, 2), ("b", 3 * day, 3)], "id string, ts long, vc int")
    table = sensors.level_store(spark, os.path.join(scratch, "store"), start)
    before = table.versions()
    new = spark.createDataFrame([("a", 1, 8, 5), ("a", 1, 9, 7), ("c", day + 2, 4, 6)], "id string, ts long, vc int, seq long")
    for _ in range(2):
        table.merge(new)
        assert rows_of(table) == [("a", 1, 9), ("a", day + 1, 2), ("b", 3 * day, 3), ("c", day + 2, 4)]
    after = table.versions()
    assert after[3] == before[3] and after[0] > before[0]
    table.merge(new.limit(0))
    assert table.versions() == after
    # An older reading that comes late changes nothing.
    table.merge(spark.createDataFrame([("a", 1, 5, 6)], new.schema))
    assert ("a", 1, 9) in rows_of(table)


def test_a_merge_that_fails_changes_nothing(spark, scratch, monkeypatch):
    table = sensors.level_store(spark, os.path.join(scratch, "store"), spark.createDataFrame([("a", 1, 1)], "id string, ts long, vc int"))
    new = spark.createDataFrame([("a", 1, 2, 1)], "id string, ts long, vc int, seq long")
    broken = new.withColumn("vc", F.when(F.col("vc") == 2, F.raise_error("stop").cast("int")))
    with pytest.raises(Exception, match="stop"):
        table.merge(broken)
    assert rows_of(table) == [("a", 1, 1)]
    table.merge(new)
    assert rows_of(table) == [("a", 1, 2)]


def test_every_reading_is_stored_or_refused(spark, data_dir, scratch):
    folder, path = os.path.join(data_dir, "odd"), os.path.join(scratch, "store")
    first = sorted(map(tuple, sensors.level_store_merge(spark, folder, path, os.path.join(scratch, "r1")).collect()), key=repr)
    again = sorted(map(tuple, sensors.level_store_merge(spark, folder, path, os.path.join(scratch, "r2")).collect()), key=repr)
    assert first == again
    readings = sensors.readings(spark, folder)
    refused = spark.read.parquet(os.path.join(scratch, "r1"))
    stored = spark.createDataFrame([r[:2] for r in first], "id string, ts long")
    assert refused.count() + readings.join(refused, "seq", "left_anti").join(stored, ["id", "ts"], "left_semi").count() == readings.count()


def test_reports_set_malformed_lines_aside(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    for name, report, kinds in (("a", feeds.page_view_report, ["behavior"]), ("b", feeds.order_receipt_report, ["order", "receipt"])):
        report(spark, folder, os.path.join(scratch, name))
        found = spark.read.parquet(os.path.join(scratch, name))
        valid = sum(feeds.ingest(spark, folder, k)[0].count() for k in kinds)
        lines = feeds.distinct_lines(feeds.raw_lines(spark, folder)).where(F.col("feed").isin(*kinds))
        assert found.count() > 0 and found.count() + valid == lines.count()
        assert found.where("line IS NULL OR reason IS NULL OR offset IS NULL").count() == 0


def test_a_new_table_is_empty(spark, scratch):
    table = StoredTable(spark, os.path.join(scratch, "t"), sensors.LEVEL_STORE, ["id", "ts"], "seq", F.lit(0))
    assert table.versions() == {} and table.read().count() == 0
