"""Keyed rolling aggregates: one output row per input row, holding the aggregate so far.

``emit="running"`` gives a row per input row, ordered by an arrival column within each
key. ``emit="final"`` gives one row per key, which is the last running row, through a
plain ``groupBy`` with map-side partial aggregation.

Running forms go through :mod:`rivulet.operators.scan`, so a hot key is split across
tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rolling_sum(df: DataFrame, key, value: str, out: str, order: str = "seq",
                buckets: int | None = None) -> DataFrame:
    """Running 64-bit sum of non-null ``value`` per key; null while all are null."""
    return running(df, _keys(key), order, [Running(out, "sum", F.col(value).cast("bigint"))], buckets)


def rolling_max(df: DataFrame, key, value: str, out: str, order: str = "seq",
                buckets: int | None = None) -> DataFrame:
    """Running maximum of non-null ``value`` per key."""
    return running(df, _keys(key), order, [Running(out, "max", F.col(value))], buckets)


def rolling_min(df: DataFrame, key, value: str, out: str, order: str = "seq",
                buckets: int | None = None) -> DataFrame:
    """Running minimum of non-null ``value`` per key."""
    return running(df, _keys(key), order, [Running(out, "min", F.col(value))], buckets)


def rolling_sum_field(df: DataFrame, key, value: str, first_fields: Sequence[str],
                      order: str = "seq", buckets: int | None = None) -> DataFrame:
    """Running sum of ``value``; each of ``first_fields`` keeps the key's first row's value."""
    aggs = [Running(f"_first_{f}", "first", F.col(f)) for f in first_fields]
    aggs.append(Running(f"_sum_{value}", "sum", F.col(value).cast("bigint")))
    out = running(df, _keys(key), order, aggs, buckets)
    for f in first_fields:
        out = out.withColumn(f, F.col(f"_first_{f}")).drop(f"_first_{f}")
    return out.withColumn(value, F.col(f"_sum_{value}")).drop(f"_sum_{value}")


def rolling_extreme_by(df: DataFrame, key, value: str, fields: Sequence[str], prefix: str,
                       highest: bool, order: str = "seq", buckets: int | None = None) -> DataFrame:
    """Per key, the row with the lowest (or highest) non-null ``value`` so far.

    Ties go to the earliest row in ``order``. Adds ``prefix + f`` for each of ``fields``;
    all are null while no row of the key has a non-null value.
    """
    tie = F.col(order)
    ranked = F.struct(F.col(value).alias("_v"), (-tie if highest else tie).alias("_o"),
                      *[F.col(f).alias(f) for f in fields])
    pick = F.when(F.col(value).isNotNull(), ranked)
    out = running(df, _keys(key), order, [Running("_best", "max" if highest else "min", pick)], buckets)
    return out.select(*df.columns, *[F.col("_best")[f].alias(prefix + f) for f in fields])


def rolling_reduce_subtract(df: DataFrame, key, value: str, first_fields: Sequence[str],
                            order: str = "seq", buckets: int | None = None) -> DataFrame:
    """The fold ``acc = first row; acc.value -= row.value`` for every later row, emitted per row.

    The fold has the closed form ``2 * first - running_sum``, whose parts are both
    associative, so it is computed without a sequential pass. Rows with null ``value``
    take no part and give no row. ``first_fields`` keep the first row's values.
    """
    rows = df.where(F.col(value).isNotNull())
    aggs = [Running("_first", "first", F.struct(*[F.col(f) for f in dict.fromkeys([*first_fields, value])])),
            Running("_sum", "sum", F.col(value).cast("bigint"))]
    out = running(rows, _keys(key), order, aggs, buckets)
    folded = F.col("_first")[value].cast("bigint") * 2 - F.col("_sum")
    cols = [F.col("_first")[c].alias(c) if c in first_fields else
            (folded.alias(c) if c == value else F.col(c)) for c in df.columns]
    return out.select(*cols)


def keyed_final(df: DataFrame, key, value: str) -> DataFrame:
    """Count, 64-bit sum, minimum and maximum of ``value`` per key: the last running row.

    Counts every row (null values and repeats included); the other three skip nulls.
    """
    return df.groupBy(*_keys(key)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col(value).cast("bigint")).alias(f"{value}_sum"),
        F.min(value).alias(f"{value}_min"),
        F.max(value).alias(f"{value}_max"),
    )
