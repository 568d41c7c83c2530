"""Running (prefix) aggregates per key in arrival order, split so no task holds a whole key.

A streaming engine emits one row per input row with the aggregate so far. On a table that
is a running window, ``agg(...).over(partitionBy(key).orderBy(seq))``. Written directly,
that puts every row of a key in one task, and a window with no key puts the whole table
in one task. Either fails at scale when one sensor, user or ad holds a third of the rows.

This module computes the same values without one task per key:

1. A key is *hot* when it holds more than ``1/buckets`` of the rows, so there are fewer
   than ``buckets`` hot keys. A frequent-items sketch over a key hash finds them, in the
   same aggregation job that counts the rows and finds the bucket boundaries.
2. Cold keys take a plain running window partitioned by key. Each holds at most one
   bucket's share of the rows.
3. Hot rows (every row, when there is no key) get a *bucket*, a contiguous range of the
   order column. Bucket boundaries are approximate quantiles of that column, so each
   bucket holds about ``1/buckets`` of the table. Within each ``(key, bucket)`` a running
   window gives the local value. The per-``(key, bucket)`` totals are prefix-combined
   across the key's earlier buckets and joined back.

Every aggregate used here is associative (count, sum, min, max, first-by-order and
last-by-order), so the local value combined with the prefix of earlier buckets equals
the running value over the whole key. Rows are shuffled once, by ``(key, bucket)``. The
prefix table has at most one row per hot key and bucket, and is broadcast when that
bound is small. Cold rows skip it entirely.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_scan_key"
BUCKET = "_scan_bucket"
COLD = -1

# Largest prefix table (hot keys times buckets) broadcast without a runtime check: a few
# narrow columns per row keep it within tens of megabytes. Above it, adaptive execution
# picks the join, and only the prefix side is shuffled since the rows are already
# partitioned by (key, bucket).
BROADCAST_PAIRS = 200_000

KINDS = ("count", "sum", "min", "max", "first", "prev")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind:
      ``count``  rows so far, this one included
      ``sum``    sum of non-null values so far; null while all are null
      ``min``/``max`` over non-null values so far; null while all are null
      ``first``  the value on the key's first row in order (may be null)
      ``prev``   the value on the previous row of the key; null on the key's first row
    """

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"running {self.kind} needs an expression")


def default_buckets(df: DataFrame) -> int:
    """The session's shuffle partition count: one bucket per reduce task by default."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def order_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    """Approximate quantiles of ``column`` cutting it into ``buckets`` ranges of similar size.

    Only ``buckets - 1`` numbers come back to the driver, however large the table.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(column, probs, 1.0 / (4 * buckets))
    out: list[float] = []
    for q in qs:
        if q is not None and (not out or q > out[-1]):
            out.append(float(q))
    return out


def with_bucket(df: DataFrame, column: str, splits: Sequence[float], name: str = BUCKET) -> DataFrame:
    """Add the bucket number of ``column`` for the given boundaries; monotone in ``column``."""
    if not splits:
        return df.withColumn(name, F.lit(0).cast("int"))
    tmp = f"{name}_value"
    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol=tmp,
                            outputCol=name, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, F.col(column).cast("double")))
    # Non-nullable, so no inferred null filter makes two uses of one input look different.
    # A null order value sorts first, and so goes to the first bucket.
    return out.withColumn(name, F.coalesce(F.col(name).cast("int"), F.lit(0))).drop(tmp)


def with_scan_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One non-null struct column holding the keys, so null keys group like any value."""
    if not keys:
        return df.withColumn(KEY, F.lit(0))
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))


def key_hash(keys: Sequence[str]) -> Column:
    """64-bit hash of the key columns, used only to pick out hot keys.

    Two keys sharing a hash both count as hot, which sends the cooler one through the
    bucketed path as well: still exact, only less cheap.
    """
    return F.xxhash64(*[F.col(k) for k in keys])


def profile(df: DataFrame, column: str, buckets: int, keys: Sequence[str] = (),
            want_splits: bool = True) -> tuple[int, list[float], list[int]]:
    """Row count, bucket boundaries of ``column`` and hot key hashes, in one aggregation job.

    Hot keys hold more than ``1/buckets`` of the rows; a frequent-items sketch over the
    key hash finds them. Only the count, ``buckets - 1`` boundaries and fewer than
    ``buckets`` hashes come back to the driver.
    """
    cols = [F.count(F.lit(1)).alias("n")]
    if want_splits and buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cols.append(F.percentile_approx(F.col(column), probs, max(10_000, 4 * buckets)).alias("q"))
    source = df
    if keys and buckets > 1:
        source = df.withColumn("_scan_hash", key_hash(keys))
        cols.append(F.expr(f"approx_top_k(_scan_hash, {buckets}, {max(10_000, 4 * buckets)})").alias("top"))
    row = source.agg(*cols).first()
    total = row["n"]
    splits: list[float] = []
    for q in (row["q"] if "q" in row else None) or []:
        if q is not None and (not splits or float(q) > splits[-1]):
            splits.append(float(q))
    hot = [t["item"] for t in (row["top"] if "top" in row else None) or []
           if t["item"] is not None and t["count"] > total / buckets]
    return total, splits, hot


def prepare_with_bound(df: DataFrame, keys: Sequence[str], order: str, buckets: int | None,
                       splits: Sequence[float] | None) -> tuple[DataFrame, int]:
    """Scan columns, and a bound on the rows of the prefix table (hot keys times buckets)."""
    buckets = buckets or default_buckets(df)
    keyed = with_scan_key(df, keys)
    if not keys and splits is not None:
        return with_bucket(keyed, order, splits), len(splits) + 1
    _, found, hot = profile(df, order, buckets, keys, want_splits=splits is None)
    splits = found if splits is None else list(splits)
    if not keys:
        return with_bucket(keyed, order, splits), len(splits) + 1
    if not hot:
        return keyed.withColumn(BUCKET, F.lit(COLD)), 0
    bucketed = with_bucket(keyed, order, splits)
    is_hot = key_hash(keys).isin(hot)
    bucketed = bucketed.withColumn(BUCKET, F.when(is_hot, F.col(BUCKET)).otherwise(F.lit(COLD)))
    return bucketed, len(hot) * (len(splits) + 1)


def prepare(df: DataFrame, keys: Sequence[str], order: str, buckets: int | None = None,
            splits: Sequence[float] | None = None) -> DataFrame:
    """Add the scan key and bucket columns (bucket ``COLD`` for rows of cold keys).

    Several scans of one input can share them, and so the partitioning.
    """
    return prepare_with_bound(df, keys, order, buckets, splits)[0]


def bounded_broadcast(prefix: DataFrame, pairs: int | None) -> DataFrame:
    """Broadcast the prefix table when its row bound is known and small; else let the runtime pick."""
    return F.broadcast(prefix) if pairs is not None and pairs <= BROADCAST_PAIRS else prefix


def _local(agg: Running, order_cols: list[Column]) -> tuple[str, Column]:
    frame = (Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    plain = Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
    name = f"_l_{agg.name}"
    if agg.kind == "count":
        return name, F.count(F.lit(1)).over(frame)
    if agg.kind == "sum":
        return name, F.sum(agg.expr).over(frame)
    if agg.kind == "min":
        return name, F.min(agg.expr).over(frame)
    if agg.kind == "max":
        return name, F.max(agg.expr).over(frame)
    if agg.kind == "first":
        return name, F.first(F.struct(agg.expr.alias("v")), ignorenulls=False).over(frame)
    return name, F.lag(F.struct(agg.expr.alias("v"))).over(plain)


def _total(agg: Running, order_cols: list[Column]) -> Column:
    name = f"_t_{agg.name}"
    if agg.kind == "count":
        return F.count(F.lit(1)).alias(name)
    if agg.kind == "sum":
        return F.sum(agg.expr).alias(name)
    if agg.kind == "min":
        return F.min(agg.expr).alias(name)
    if agg.kind == "max":
        return F.max(agg.expr).alias(name)
    ordered = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)], agg.expr.alias("v"))
    if agg.kind == "first":
        return F.min(ordered).alias(name)
    return F.max(ordered).alias(name)


def _prefix(agg: Running) -> Column:
    before = (Window.partitionBy(KEY).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    col = F.col(f"_t_{agg.name}")
    name = f"_p_{agg.name}"
    if agg.kind in ("count", "sum"):
        return F.sum(col).over(before).alias(name)
    if agg.kind == "min":
        return F.min(col).over(before).alias(name)
    if agg.kind == "max":
        return F.max(col).over(before).alias(name)
    if agg.kind == "first":
        return F.first(col, ignorenulls=False).over(before).alias(name)
    return F.last(col, ignorenulls=False).over(before).alias(name)


def _combine(agg: Running) -> Column:
    local, prior = F.col(f"_l_{agg.name}"), F.col(f"_p_{agg.name}")
    if agg.kind == "count":
        return local + F.coalesce(prior, F.lit(0))
    if agg.kind == "sum":
        return (F.when(prior.isNull(), local).when(local.isNull(), prior)
                .otherwise(local + prior))
    if agg.kind == "min":
        return F.least(local, prior)
    if agg.kind == "max":
        return F.greatest(local, prior)
    if agg.kind == "first":
        return F.when(prior.isNotNull(), prior["v"]).otherwise(local["v"])
    return F.when(local.isNotNull(), local["v"]).otherwise(prior["v"])


def drop_copies(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep one row per key and ``order`` value, for inputs where such rows are identical copies.

    Copies share their key and bucket, so they meet in one partition of the scan, next to
    each other in order. A window with the scan's own partitioning and order spots them,
    adding neither an exchange nor a sort.
    """
    ordered = [F.col(c) for c in order]
    w = Window.partitionBy(KEY, BUCKET).orderBy(*ordered)
    position = F.struct(*ordered)
    marked = df.withColumn("_copy", F.coalesce(F.lag(position).over(w) == position, F.lit(False)))
    return marked.where(~F.col("_copy")).drop("_copy")


def running(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
            aggs: Sequence[Running], buckets: int | None = None,
            splits: Sequence[float] | None = None, keep_scan_columns: bool = False,
            copies: bool = False) -> DataFrame:
    """Add one column per running aggregate, computed per key in ``order``.

    ``order`` names the ordering column, or several for a composite order whose first
    column decides the bucket. The order must be unique within a key, except that with
    ``copies=True`` rows repeating a key and order value are taken as identical copies
    and kept once. When ``df`` already carries scan columns from :func:`prepare` (or
    from an earlier call with ``keep_scan_columns=True``), they are reused, and so is
    the partitioning.
    """
    order = [order] if isinstance(order, str) else list(order)
    order_cols = [F.col(c) for c in order]
    pairs = None
    if KEY not in df.columns or BUCKET not in df.columns:
        df, pairs = prepare_with_bound(df, keys, order[0], buckets, splits)
    if copies:
        df = drop_copies(df, order)

    local = df.select("*", *[c.alias(n) for n, c in (_local(a, order_cols) for a in aggs)])
    # Only hot buckets need a prefix. The filter is on a partition column, so it moves below
    # the window, and the totals are aggregated partially straight from the input.
    totals = local.where(F.col(BUCKET) != COLD).groupBy(KEY, BUCKET).agg(*[_total(a, order_cols) for a in aggs])
    prefix = bounded_broadcast(totals.select(KEY, BUCKET, *[_prefix(a) for a in aggs]), pairs)
    joined = local.join(prefix, [KEY, BUCKET], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[_combine(a).alias(a.name) for a in aggs],
    )
    if not keep_scan_columns:
        out = out.drop(KEY, BUCKET)
    return out
