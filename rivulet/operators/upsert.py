"""Keyed writes into a stored table: plain inserts that keep the first row per key, and upserts.

Both reduce to a ``groupBy`` on the table key with a ``max``/``min`` over a struct whose
leading fields give the priority, so Spark aggregates partially on the map side and a
hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def store_reject_reason(key_columns: Sequence[str], value_columns: Sequence[str],
                        max_lengths: dict[str, int] | None = None) -> Column:
    """Why a row cannot be stored (null when it can): a null column or a text too long."""
    reason = None
    for c in [*key_columns, *value_columns]:
        cond = F.col(c).isNull()
        msg = F.lit(f"null {c}")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    for c, limit in (max_lengths or {}).items():
        cond = F.length(F.col(c)) > limit
        msg = F.lit(f"{c} longer than {limit} characters")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    return reason.otherwise(F.lit(None).cast("string"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, which an insert-only table keeps."""
    best = F.min(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col("_b")[v].alias(v) for v in values])


def key_conflicts(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows that lose to an earlier row with the same key under insert-only semantics."""
    first = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    joined = df.join(first, list(keys), "inner")
    return joined.where(F.col(order) != F.col("_first")).drop("_first")


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str], values: Sequence[str],
           order: str = "seq") -> DataFrame:
    """The table after merging ``updates`` into ``stored`` by ``keys``.

    A key present in ``updates`` takes the values of its update with the greatest
    ``order``; other stored keys keep theirs. Merging the same updates again gives the
    same table.
    """
    old = stored.select(*keys, F.lit(0).alias("_prio"), F.lit(None).cast("bigint").alias("_o"), *values)
    new = updates.select(*keys, F.lit(1).alias("_prio"), F.col(order).cast("bigint").alias("_o"), *values)
    best = F.max(F.struct("_prio", "_o", *values))
    merged = old.unionByName(new).groupBy(*keys).agg(best.alias("_b"))
    return merged.select(*keys, *[F.col("_b")[v].alias(v) for v in values])
