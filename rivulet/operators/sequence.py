"""Operators over a key's rows in time order: the latest earlier row of another table, and visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, default_buckets, key_hash, profile, running


def slot(time: str, width: int) -> Column:
    """The number of the stretch of ``width`` that ``time`` lies in, rounded down for negative times too."""
    return F.expr(f"`{time}` div {width} - int(`{time}` % {width} < 0)")


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, within: int, tie: str = "seq",
                  buckets: int | None = None) -> DataFrame:
    """``left`` with ``found``: the latest row of ``right`` with the same ``key``, by ``time`` and then ``tie``.

    It may be as late as the left row and at most ``within`` earlier; ``found`` is null if there is none,
    or if the left row has no key or time. Rows of ``right`` without one are never found. Every
    left row gives one row.

    This is an as-of join without a join: both tables go through one running maximum per key, which
    splits keys with very many rows over time ranges. So no task holds a hot key, and no pair is formed.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    rest = [c for c in right.columns if c not in (key, time, tie)]
    one = F.struct(*[F.col(c) for c in (time, tie, *rest)])
    box = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    seekers = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), box.alias("_row"), usable.alias("_usable"))
    offers = right.where(usable).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), one.alias("_offer"))
    rows = seekers.where("_usable").drop("_usable").unionByName(offers, allowMissingColumns=True)
    # Offers sort before seekers of the same time, so a running maximum up to a seeker has seen them all.
    seen = running(rows, ["_key"], ["_time", "_side"], [Running("_found", "max", F.col("_offer"))], buckets).where("_side = 1")
    found = F.when(F.col("_time") - F.col("_found")[time] <= within, F.col("_found"))
    none = F.lit(None).cast(offers.schema["_offer"].dataType)
    both = seen.select("_row", found.alias("found")).unionByName(seekers.where("NOT _usable").select("_row", none.alias("found")))
    return both.select(*[F.col("_row")[c].alias(c) for c in left.columns], "found")


def visits(rows: DataFrame, key: str, time: str, pause: int, sums: dict[str, Column]) -> DataFrame:
    """Divide each key's rows into visits: a row more than ``pause`` after the one before starts a new one.

    Returns ``key``, ``start``, ``end`` (least and greatest ``time``), ``events`` and the ``sums``, one row per
    visit. Rows without key or time are left out. Order doesn't matter.

    Rows in one time slot of ``pause`` can't lie in different visits, so each slot is summed up first, where
    the rows are read. After that a key has at most one row per slot, however many events it had.
    """
    width = max(1, pause)
    slots = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("_key"), slot(time, width).alias("_slot")).agg(
        F.min(time).alias("_low"), F.max(time).alias("_high"), F.count(F.lit(1)).alias("events"), *[F.sum(c).alias(n) for n, c in sums.items()])
    # Dealt by key alone, so that the windows and the last aggregation need no further exchange.
    by_key = Window.partitionBy("_key").orderBy("_slot")
    before = F.lag("_high").over(by_key)
    starts = slots.withColumn("_start", F.when(before.isNull() | (F.col("_low") - before > pause), F.col("_low")))
    whole = starts.withColumn("_start", F.last("_start", ignorenulls=True).over(by_key))
    out = whole.groupBy("_key", "_start").agg(F.max("_high").alias("end"), *[F.sum(n).alias(n) for n in ("events", *sums)])
    return out.select(F.col("_key").alias(key), F.col("_start").alias("start"), "end", "events", *sums)


def reached_steps(rows: DataFrame, keys: Sequence[str], time: str, step: Column, steps: int, buckets: int | None = None) -> DataFrame:
    """Per key, how many of the steps 0, 1, ... it has taken in order: columns ``keys`` and ``reached``.

    ``step`` gives a row's step; rows where it is null don't count. Step ``n`` counts if step ``n - 1`` was
    counted at the same time or before. Rows of one time count in the order of their steps.
    """
    taken = rows.select(*keys, time, step.alias("_step")).where(F.col("_step").isNotNull() & F.col(time).isNotNull())
    taken = taken.withColumn("_counts", F.col("_step") == 0)
    for n in range(1, steps):
        # The first pass finds how rows are dealt out; later ones keep that.
        taken = running(taken, keys, [time, "_step"], [Running("_before", "max", F.col("_counts") & (F.col("_step") == n - 1))],
                        buckets, keep_scan_columns=True)
        taken = taken.withColumn("_counts", F.col("_counts") | ((F.col("_step") == n) & F.coalesce(F.col("_before"), F.lit(False)))).drop("_before")
    return taken.groupBy(*keys).agg(F.coalesce(F.max(F.when(F.col("_counts"), F.col("_step") + 1)), F.lit(0)).alias("reached"))


def next_rows(rows: DataFrame, key: str, order: Sequence[str], value: str, within: int, buckets: int | None = None) -> DataFrame:
    """Every two rows of a key in direct succession, at most ``within`` apart: ``key``, ``value`` and ``next_value``.

    ``order`` starts with the time. Rows without key or time are left out. Rows equal in ``order`` follow by ``value``.

    Rows are dealt by key, once. Only a hot key, with more than one in ``buckets`` of the rows, is spread over time
    slots of ``within``. Its successive rows lie in one slot or in two that follow each other, so each slot's
    last row is then matched with the first row of the next slot.
    """
    time, width = order[0], max(1, within)
    usable = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, *order, value)
    _, _, hot = profile(usable, time, buckets or default_buckets(rows), [key], want_splits=False)
    is_hot = key_hash([key]).isin(hot) if hot else F.lit(False)
    here = Window.partitionBy(key, "_slot").orderBy(*order, value)
    # Callers often group the pairs where they are found, so parts are half as large as in other shuffles to leave memory for that.
    dealt = usable.withColumn("_slot", F.when(is_hot, slot(time, width))).repartition(
        2 * default_buckets(rows), key, *["_slot"] if hot else [])
    pairs = dealt.select(
        key, time, value, F.lead(time).over(here).alias("_time"), F.lead(value).over(here).alias("_value"))
    if hot:
        row = F.struct(*order, value)
        ends = usable.where(is_hot).groupBy(key, slot(time, width).alias("_slot")).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
        ends = ends.withColumn("_next", F.lead("_first").over(Window.partitionBy(key).orderBy("_slot")))
        pairs = pairs.unionByName(ends.select(key, *[F.col("_last")[c].alias(c) for c in (time, value)],
                                              F.col("_next")[time].alias("_time"), F.col("_next")[value].alias("_value")))
    return pairs.where(F.col("_time") - F.col(time) <= within).select(key, value, F.col("_value").alias(f"next_{value}"))
