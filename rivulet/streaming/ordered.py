"""A caller's own fold or two-input logic on endless streams, each key's rows in order.

The logic's state is Spark's keyed state, committed to the checkpoint with every micro-batch, so a
restart goes on where the last one ended. Spark takes milliseconds for each group that it hands to Python,
so keys are dealt to :data:`KEY_GROUPS` groups, and a group's states are kept together. A batch reads and
writes the states of those groups that it has rows of. Within a batch Spark sorts the rows, spilling to
disk, and hands them over in pieces: a key with millions of new rows needs no more memory than any other.

Rows must come in order from batch to batch. For two inputs, :class:`Merged` sees to that: it holds back
rows until the other input has passed them.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from rivulet.operators.combine import connect
from rivulet.operators.ordered import Step, by_side, record_batch
from rivulet.streaming.tables import EPOCH, EpochTable, run_available

WHOLE = (ByteType, ShortType, IntegerType, LongType)
SORT_CHECK = "spark.sql.streaming.unsupportedOperationCheck"
# A checkpoint can only be resumed with the number of groups that it began with.
KEY_GROUPS = 1024


def pack_states(states: dict[Any, tuple], schema: pa.Schema) -> bytes:
    """The states of many keys as one Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_batch(record_batch([(key, *state) for key, state in states.items()], schema))
    return sink.getvalue().to_pybytes()


def unpack_states(packed: bytes) -> dict[Any, tuple]:
    """The states by key."""
    keys, *columns = (c.to_pylist() for c in pa.ipc.open_stream(packed).read_all().columns)
    return dict(zip(keys, zip(*columns)))


def process_stream(rows: DataFrame, key: str, order: Sequence[str], step: Step, out: StructType, state: StructType) -> DataFrame:
    """The streaming form of :func:`rivulet.operators.ordered.process`; ``step``'s state is a tuple of type ``state``.

    Start the resulting stream within :func:`sorted_batches`. The first column of ``order`` must never
    fall for a key; a row that comes too late stops the stream with an error.
    """
    names = rows.columns
    nulls = sum((F.col(f"`{c}`").isNull().cast("bigint") * (1 << i) for i, c in enumerate(names)), F.lit(0))
    # Whole numbers next to nulls would turn into floating-point ones in pandas.
    filled = [F.coalesce(F.col(f"`{f.name}`"), F.lit(0).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, WHOLE)
              else F.col(f"`{f.name}`") for f in rows.schema.fields]
    fields, at_key, at_order = out.fieldNames(), names.index(key), names.index(order[0])
    place = rows.select(F.col(key).alias("_key"), F.col(order[0]).alias("_reached"))
    stored = to_arrow_schema(StructType([*place.schema.fields, *state.fields]), timestamp_utc=False)

    def run(group: tuple, pieces: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        record = namedtuple("Record", names, rename=True)
        states = unpack_states(kept.get[0]) if kept.exists else {}
        for piece in pieces:
            emitted = []
            for _, *values, mask in zip(*(piece[c].tolist() for c in piece.columns)):
                if mask:
                    values = [None if mask >> i & 1 else v for i, v in enumerate(values)]
                name, at = values[at_key], values[at_order]
                reached, *current = states.get(name, (None,))
                if reached is not None and at < reached:
                    raise ValueError(f"key {name!r}: {order[0]} {at} came after {reached}")
                after, new = step(tuple(current) if current else None, record._make(values))
                states[name] = (at, *after)
                emitted.extend(new)
            yield pd.DataFrame({f: pd.Series(v, dtype=object) for f, v in zip(fields, zip(*emitted) if emitted else [()] * len(fields))})
        kept.update((pack_states(states, stored),))

    # No number of partitions is given, so that it always equals that of the state.
    dealt = F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_GROUPS)).alias("_group")
    ordered = rows.select(dealt, *filled, nulls.alias("_nulls")).repartition("_group").sortWithinPartitions("_group", key, *order)
    return ordered.groupBy("_group").applyInPandasWithState(run, out, "states binary", "append", GroupStateTimeout.NoTimeout)


@contextmanager
def sorted_batches(spark: SparkSession) -> Iterator[None]:
    """Let a stream start that sorts within each micro-batch.

    Spark refuses sorts on streams, as they can't order the whole stream. Here each batch is
    sorted for itself, which is all that keyed logic needs when batches come in order.
    """
    before = spark.conf.get(SORT_CHECK, "true")
    spark.conf.set(SORT_CHECK, "false")
    try:
        yield
    finally:
        spark.conf.set(SORT_CHECK, before)


def run_process(rows: DataFrame, key: str, order: Sequence[str], step: Step, out_type: StructType, state: StructType,
                checkpoint: str, out: str) -> DataFrame:
    """Process everything that the stream holds now; returns all rows emitted so far."""
    spark = rows.sparkSession
    stream = process_stream(rows, key, order, step, out_type, state)
    with sorted_batches(spark):
        run_available(stream.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(out_type).parquet(out)


def run_fold(rows: DataFrame, key: str, order: str, fold: Callable[[tuple | None, Any], tuple], state: StructType,
             checkpoint: str, out: str) -> DataFrame:
    """Fold each key's rows in ``order``: ``fold(accumulator, row)`` gives the new accumulator, None standing for none yet.

    Returns ``order``, ``key`` and the accumulator after each row, for all rows so far.
    """
    kinds = {f.name: f for f in rows.schema.fields}

    def step(before: tuple | None, row: Any) -> tuple[tuple, list[tuple]]:
        after = fold(before, row)
        return after, [(getattr(row, order), getattr(row, key), *after)]

    return run_process(rows, key, [order], step, StructType([kinds[order], kinds[key], *state.fields]), state, checkpoint, out)


class Merged:
    """Two live inputs as one table of rows in order, each released once both inputs have passed it.

    Rows that one input is ahead with wait in a folder of their own; nothing else is written twice. One
    folder per micro-batch, overwritten when the batch is replayed.
    """

    def __init__(self, path: str, schema: StructType, order: str):
        self.schema, self.order = schema, order
        self.released, self.waiting, self.reached = (EpochTable(f"{path}/{name}") for name in ("released", "waiting", "reached"))

    def _read(self, spark: SparkSession, table: EpochTable, epoch: int, schema: StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(table.epoch_path(epoch))

    def add(self, batch: DataFrame, epoch: int) -> None:
        spark, position = batch.sparkSession, f"side string, at {self.schema[self.order].dataType.simpleString()}"
        come = batch.groupBy("side").agg(F.max(self.order).alias("at"))
        if epoch:
            batch = batch.unionByName(self._read(spark, self.waiting, epoch - 1, self.schema))
            come = come.unionByName(self._read(spark, self.reached, epoch - 1, position))
        # Two rows at most: how far each input has come.
        reached = {r.side: r["at"] for r in come.groupBy("side").agg(F.max("at").alias("at")).collect()}
        spark.createDataFrame(list(reached.items()), position).coalesce(1).write.mode("overwrite").parquet(self.reached.epoch_path(epoch))
        passed = F.col(self.order) <= min(reached.values()) if len(reached) == 2 else F.lit(False)
        self.released.write_batch(batch.where(passed), epoch)
        self.waiting.write_batch(batch.where(~passed), epoch)

    def _last(self, spark: SparkSession) -> int | None:
        return self.reached.read_all(spark).agg(F.max(EPOCH)).first()[0]

    def held(self, spark: SparkSession) -> DataFrame:
        """The rows that one input is ahead with."""
        last = self._last(spark)
        return spark.createDataFrame([], self.schema) if last is None else self._read(spark, self.waiting, int(last), self.schema)

    def release_rest(self, spark: SparkSession) -> None:
        """Release the rows still waiting, for when no older ones can come."""
        last = self._last(spark)
        if last is not None:
            rest = self._read(spark, self.waiting, int(last), self.schema)
            rest.write.mode("overwrite").parquet(f"{self.released.epoch_path(int(last))}_rest")
            self.waiting.write_batch(spark.createDataFrame([], self.schema), int(last))

    def stream(self, spark: SparkSession) -> DataFrame:
        """The released rows as a stream, in order from batch to batch."""
        return spark.readStream.schema(self.schema).parquet(f"{self.released.path}/*")


def merged_inputs(inputs: dict[str, DataFrame], order: str, out: str) -> tuple[DataFrame, Merged]:
    """Two inputs as one table with a column ``side``, and the place next to ``out`` where its rows are put in order."""
    left, right = inputs
    both = connect(inputs[left], inputs[right], left, right)
    return both, Merged(f"{out}_merged", both.schema, order)


def run_co_process(inputs: dict[str, DataFrame], key: str, order: str, steps: dict[str, Step], out_type: StructType,
                   state: StructType, checkpoint: str, out: str, complete: bool = False) -> DataFrame:
    """Run one logic for each of two live inputs over the state of their common ``key``, both taken together in ``order``.

    ``inputs`` and ``steps`` are by side. On equal ``order`` the side named first comes first. However
    the inputs are cut into batches and whichever is ahead, the result is the same. With
    ``complete`` both inputs have delivered all up to their ends, so that nothing is held back.
    Returns all rows emitted so far.
    """
    both, merged = merged_inputs(inputs, order, out)
    spark, right = both.sparkSession, list(inputs)[1]
    run_available(both.writeStream.foreachBatch(merged.add), f"{checkpoint}/merge")
    if complete:
        merged.release_rest(spark)
    rows = merged.stream(spark).withColumn("_second", F.col("side") == right)
    return run_process(rows, key, [order, "_second"], by_side(steps), out_type, state, f"{checkpoint}/process", out)
