"""Result tables of streaming queries and a helper that runs a query over all available input.

An :class:`EpochTable` stores each micro-batch under its own ``epoch=N`` folder and
overwrites that folder when the batch is replayed after a failure, so output stays
exactly-once. Streams that re-emit a key's row when it changes (update mode) read back
the newest row per key. Append streams use Spark's file sink, whose commit log already
makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH = "epoch"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, checkpointed with each micro-batch.

    Set this before the first query starts. Exact distinct visitors and waiting payments
    never expire, so their state grows with the data and is better off the JVM heap.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_continuously(writer: DataStreamWriter, checkpoint: str, every: str = "1 minute",
                     name: str | None = None) -> StreamingQuery:
    """Start the query on an endless source with a micro-batch every ``every``; returns the
    running query, which resumes from ``checkpoint`` whenever it is restarted."""
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run the query over everything available now, in as many micro-batches as its source
    allows, and stop. Progress and state are kept in ``checkpoint``, so a later run resumes."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class EpochTable:
    """A folder of per-micro-batch outputs, written idempotently."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def epoch_path(self, epoch: int) -> str:
        return f"{self.path}/{EPOCH}={epoch:012d}"

    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(self.epoch_path(epoch))

    def read_all(self, spark: SparkSession, schema=None) -> DataFrame:
        """Every row of every batch, with its ``epoch``."""
        reader = spark.read.option("basePath", self.path)
        return reader.parquet(f"{self.path}/{EPOCH}=*")

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The newest row per key: what an updated table holds after the last batch."""
        df = self.read_all(spark)
        values = [c for c in df.columns if c not in (*keys, EPOCH)]
        best = F.max(F.struct(F.col(EPOCH), *[F.col(c) for c in values]))
        return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col("_b")[c].alias(c) for c in values])

    def compact(self, spark: SparkSession, keys: Sequence[str], target: str) -> DataFrame:
        """Write the newest row per key to ``target`` as one plain table and return it.

        Long-running update streams add a folder per micro-batch; readers of the compacted
        table no longer pay for every batch ever written.
        """
        self.read_latest(spark, keys).write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
