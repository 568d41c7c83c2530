"""Layout operators: keep the same multiset of rows, change how they lie in partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, key: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add a computed key and hash-partition by it, so equal keys share one partition."""
    keyed = df.withColumn(name, key)
    return keyed.repartition(partitions, name) if partitions else keyed.repartition(name)


def parity(c: Column) -> Column:
    """'even' or 'odd' by the remainder of ``c`` modulo 2; null for null."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c % 2 == 0, "even").otherwise("odd")


def shuffle_random(df: DataFrame, partitions: int, seed: int = 0) -> DataFrame:
    """Send each row to a pseudo-random partition fixed by ``seed`` and the row's content.

    Unlike ``rand()``, the target does not change when a task is retried, so a retry
    sends every row where the first attempt did.
    """
    return df.repartition(partitions, F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` of nearly equal size, whatever the keys."""
    return df.repartition(partitions)


def rescale(df: DataFrame, partitions: int) -> DataFrame:
    """Merge neighbouring partitions down to at most ``partitions`` without an exchange."""
    return df.coalesce(partitions)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, for checking balance and co-location."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()
