"""Structured Streaming jobs: the unbounded forms of the keyed counts, folds, matches and loads.

Each ``*_stream`` function turns streaming inputs into a streaming result. Each ``run_*``
function starts it against a checkpoint and an output folder, processes everything
available, and returns the result table as a batch DataFrame. Run it again with the same
checkpoint after more input lands and it resumes where it stopped. No row is lost or
counted twice: state and progress are committed per micro-batch, and outputs are
exactly-once (Spark's file sink, or per-batch folders overwritten on replay).

Aggregates run in update mode: a key's row is re-emitted whenever it changes, and the
result table keeps the newest row per key. Exact distinct counts keep every visitor in
state, since visitors never expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rivulet.functions.json import json_object
from rivulet.functions.parse import parse_columns
from rivulet.operators.reconcile import with_id
from rivulet.plans import payments, sensors
from rivulet.plans.clickstream import channel_label, page_view_rows
from rivulet.sinks.text import labelled
from rivulet.streaming import ordered
from rivulet.streaming.tables import EpochTable, run_available

# ---------------------------------------------------------------- stream transforms


def keyed_aggregate_stream(readings: DataFrame) -> DataFrame:
    """Count, 64-bit sum, minimum and maximum of level per sensor."""
    return readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"))


def page_view_count_stream(behavior: DataFrame) -> DataFrame:
    """The number of page views so far, labelled ``pv``."""
    return page_view_rows(behavior).groupBy().agg(F.count(F.lit(1)).alias("pv_count")).select(
        F.lit("pv").alias("label"), "pv_count")


def unique_visitor_stream(behavior: DataFrame) -> DataFrame:
    """The exact number of distinct page-view visitors so far."""
    visitors = page_view_rows(behavior).where(F.col("user_id").isNotNull()).select("user_id")
    return visitors.dropDuplicates(["user_id"]).groupBy().agg(F.count(F.lit(1)).alias("uv_count"))


def ad_click_stream(clicks: DataFrame) -> DataFrame:
    """Click count per (province, ad)."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def channel_count_stream(events: DataFrame) -> DataFrame:
    """Event count per (channel, behavior), with the label."""
    counts = events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("channel", "behavior", channel_label().alias("label"), "events")


def latest_json_stream(readings: DataFrame) -> DataFrame:
    """Per sensor, the JSON of its reading with the greatest ``seq`` so far."""
    best = F.max(F.struct(F.col("seq"), json_object().alias("json")))
    return readings.groupBy("id").agg(best.alias("_b")).select(
        F.col("id").alias("field"), F.col("_b")["json"].alias("value"), F.col("_b")["seq"].alias("seq"))


def parsed_line_stream(lines: DataFrame, layout, keep=("offset",)) -> DataFrame:
    """Lines with typed fields and a reject ``reason``; repeated ``(feed, offset)`` copies dropped."""
    distinct = lines.dropDuplicates(["feed", "offset"]).select("feed", *keep, "line")
    return parse_columns(distinct, layout)


# ---------------------------------------------------------------- runners

def _run_update(stream: DataFrame, keys: list[str], checkpoint: str, out: str,
                on_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    table = EpochTable(out)

    def write(batch: DataFrame, epoch: int) -> None:
        table.write_batch(batch, epoch)
        if on_batch is not None:
            on_batch(batch, epoch)

    run_available(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    spark = stream.sparkSession
    return table.read_latest(spark, keys)


def _run_append(stream: DataFrame, checkpoint: str, out: str) -> DataFrame:
    run_available(stream.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return stream.sparkSession.read.parquet(out)


def run_keyed_aggregate(readings: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Live count, sum, minimum and maximum of level per sensor; returns the current table."""
    return _run_update(keyed_aggregate_stream(readings), ["id"], checkpoint, out)


def run_page_views(behavior: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Live page-view count, labelled ``pv``; returns the current one-row table."""
    return _run_update(page_view_count_stream(behavior), ["label"], checkpoint, out)


def run_unique_visitors(behavior: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Live exact count of distinct page-view visitors; returns the current one-row table."""
    table = _run_update(unique_visitor_stream(behavior).withColumn("_k", F.lit(0)), ["_k"], checkpoint, out)
    return table.select("uv_count")


def run_ad_clicks(clicks: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Live click count per (province, ad); returns the current table."""
    return _run_update(ad_click_stream(clicks), ["province", "ad_id"], checkpoint, out)


def run_channel_counts(events: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Live event count per (channel, behavior) with its label; returns the current table."""
    return _run_update(channel_count_stream(events), ["channel", "behavior"], checkpoint, out)


def run_kv_hash(readings: DataFrame, checkpoint: str, out: str, hash_key: str = "sensor",
                store_writer: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Keep hash ``hash_key`` current: each batch's changed fields are written to the store
    (``store_writer``, e.g. :func:`rivulet.sinks.stores.write_hash`) and to the result table."""
    def push(batch: DataFrame, epoch: int) -> None:
        if store_writer is not None:
            store_writer(batch.select(F.lit(hash_key).alias("hash_key"), "field", "value"))

    table = _run_update(latest_json_stream(readings), ["field"], checkpoint, out, push)
    return table.select("field", "value")


def run_level_store_merge(stored: DataFrame, readings: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Merge each batch's valid readings into the sensor table in ``out``, by ``(id, ts)``; returns the table.

    A new table begins with the rows of ``stored``. Refused readings go to ``<out>_rejects`` with their
    reasons. Replaying a batch leaves both as they are.
    """
    table, rejects = sensors.level_store(readings.sparkSession, out, stored), EpochTable(f"{out}_rejects")

    def write(batch: DataFrame, epoch: int) -> None:
        checked = batch.withColumn("reason", sensors.store_reason())
        rejects.write_batch(checked.where("reason IS NOT NULL"), epoch)
        table.merge(checked.where("reason IS NULL"))

    run_available(readings.writeStream.foreachBatch(write), checkpoint)
    return table.read().select("id", "ts", "vc")


def first_less_later(before: tuple | None, reading) -> tuple:
    """A fold that keeps a sensor's first time, and its first level less all later ones."""
    return (reading.ts, reading.vc) if before is None else (before[0], before[1] - reading.vc)


def run_rolling_reduce(readings: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Per sensor, the folded reading for every reading with a level, appended as it comes; returns all rows so far."""
    rows = readings.where("vc IS NOT NULL").select("seq", "id", "ts", "vc")
    folded = StructType([StructField("ts", LongType()), StructField("vc", LongType())])
    return ordered.run_fold(rows, "id", "seq", first_less_later, folded, checkpoint, out)


LEVELS_SO_FAR = StructType([StructField("vc_sum", LongType()), StructField("vc_min", IntegerType()), StructField("vc_max", IntegerType())])


def levels_so_far(before: tuple | None, reading) -> tuple:
    """A fold that keeps the sum, minimum and maximum of a sensor's levels; null levels change nothing."""
    total, low, high = before or (None, None, None)
    level = reading.vc
    if level is None:
        return total, low, high
    return (level, level, level) if total is None else (total + level, min(low, level), max(high, level))


def run_ordered_fold(readings: DataFrame, checkpoint: str, out: str, fold=levels_so_far, state: StructType = LEVELS_SO_FAR) -> DataFrame:
    """A caller's own fold over each sensor's readings: the accumulator after every reading so far."""
    return ordered.run_fold(readings.select("seq", "id", "ts", "vc"), "id", "seq", fold, state, checkpoint, out)


ALARM = StructType([StructField("seq", LongType()), StructField("id", StringType()), StructField("ts", LongType()), StructField("vc", IntegerType()),
                    StructField("from_ts", LongType()), StructField("from_vc", IntegerType())])
RISE = StructType([*[StructField(n, LongType()) for n in ("ts", "vc", "rises", "from_ts", "from_vc")]])


def watch_rise(alarm_at: int):
    """Logic that emits a row when a sensor's level has risen ``alarm_at`` readings in a row, once per rise.

    The state holds the last reading that counted, the number of rises up to it, and the reading before the
    first of them. Late and repeated readings, and those without time or level, don't count.
    """
    def step(state: tuple | None, row) -> tuple[tuple, list[tuple]]:
        ts, level, rises, from_ts, from_level = state or (None,) * 5
        if row.ts is None or row.vc is None or (ts is not None and row.ts <= ts):
            return (ts, level, rises, from_ts, from_level), []
        if level is None or row.vc <= level:
            return (row.ts, row.vc, 0, None, None), []
        start = (from_ts, from_level) if rises else (ts, level)
        return (row.ts, row.vc, rises + 1, *start), [(row.seq, row.id, row.ts, row.vc, *start)] if rises + 1 == alarm_at else []

    return step


def run_level_alarms(readings: DataFrame, checkpoint: str, out: str, alarm_at: int = 3) -> DataFrame:
    """Flood warnings: a row for each reading with which a sensor's level has risen ``alarm_at`` times in a row."""
    return ordered.run_process(readings.select("seq", "id", "ts", "vc"), "id", ["seq"], watch_rise(alarm_at), ALARM, RISE, checkpoint, out)


def run_transaction_counts(orders: DataFrame, receipts: DataFrame, checkpoint: str, out: str, complete: bool = False) -> DataFrame:
    """For every payment event and receipt, how many of each its transaction has had up to then."""
    inputs = {"order": with_id(orders).select("seq", "tx_id"), "receipt": with_id(receipts).select("seq", "tx_id")}
    steps = {"order": payments.count_on_order, "receipt": payments.count_on_receipt}
    return ordered.run_co_process(inputs, "tx_id", "seq", steps, payments.RUNNING_COUNT_SCHEMA, payments.RUNNING_COUNT_STATE,
                                  checkpoint, out, complete)


def run_ingest(lines: DataFrame, layout, checkpoint: str, out: str, rejects: str, together: bool = False) -> DataFrame:
    """Parse a stream of ``(feed, offset, line)`` rows: valid rows to ``out``, rejects (with
    offset, line and reason) to ``rejects``. Each batch goes to its own folder in both, so
    a restart writes each line exactly once.

    Lines that have been seen are kept as state, unless all copies of a line come ``together`` in
    one batch, as they do from a source that follows offsets."""
    names = [n for n, _ in layout]
    good, bad = EpochTable(out), EpochTable(rejects)

    def write(batch: DataFrame, epoch: int) -> None:
        if together:
            batch = parsed_line_stream(batch, layout)
        batch.persist()
        good.write_batch(batch.where("reason IS NULL").select("offset", *names), epoch)
        bad.write_batch(batch.where("reason IS NOT NULL").select("feed", "offset", "line", "reason"), epoch)
        batch.unpersist()

    parsed = lines if together else parsed_line_stream(lines, layout)
    run_available(parsed.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return good.read_all(lines.sparkSession).drop("epoch")


def _run_distinct(stream: DataFrame, keys: list[str], checkpoint: str, out: str, together: bool) -> DataFrame:
    """Append one row per key to ``out``. If all copies come ``together`` in one batch, no state is kept."""
    if not together:
        return _run_append(stream.dropDuplicates(keys), checkpoint, out)
    table = EpochTable(out)
    run_available(stream.writeStream.foreachBatch(lambda batch, epoch: table.write_batch(batch.dropDuplicates(keys), epoch)), checkpoint)
    return table.read_all(stream.sparkSession).drop("epoch")


def run_line_echo(lines: DataFrame, checkpoint: str, out: str, together: bool = False) -> DataFrame:
    """Every distinct line as it arrives: ``feed, offset, text``. For ``together``, see :func:`run_ingest`."""
    echo = lines.select("feed", "offset", F.col("line").alias("text"))
    return _run_distinct(echo, ["feed", "offset"], checkpoint, out, together)


def run_labelled_echo(messages: DataFrame, label: str, checkpoint: str, out: str, together: bool = False) -> DataFrame:
    """Every message (``offset, value``) with a printable ``label> value`` rendering. For ``together``, see :func:`run_ingest`."""
    rendered = messages.select("offset", "value", labelled([F.col("value")], label).alias("rendered"))
    return _run_distinct(rendered, ["offset"], checkpoint, out, together)


def read_stream_folder(spark: SparkSession, folder: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest file first, ``files_per_batch`` per batch.

    With None, a batch takes every file that is new.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
