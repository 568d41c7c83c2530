"""Reconciling payment events with provider receipts on a shared transaction id.

Three matching rules:

* :func:`match_all` is the plain equi-join: every order-side row with every receipt-side
  row of its id. It is right when ids are unique on each side.
* :func:`match_within` is the same join limited to pairs whose times lie within a bound.
* :func:`consume_once` is the streaming rule. Taking both sides in arrival order, each id
  holds at most one waiting row. An arriving row matches a waiting row of the other side
  and both leave. Otherwise it replaces a waiting row of its own side, or starts waiting.

Consume-once as a table job: number each id's rows ``rn`` in arrival order. A row is an
*anchor* when it is the id's first row or has the same side as the row before it.
Anchors always wait, and from an anchor on the sides alternate, each row matching the
one before it. So a row matches exactly when ``rn - anchor`` is odd, with ``anchor``
the latest anchor up to it, and its partner is the previous row. Both are running
quantities (previous row, running count, running max), computed in one two-level pass
over arrival-range buckets, so a hot id is not held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import BUCKET, COLD, KEY, bounded_broadcast, drop_copies, prepare_with_bound

ORDER_SIDE, RECEIPT_SIDE = "order", "receipt"

MATCH_COLUMNS = ["tx_id", "order_seq", "receipt_seq", "order_id", "order_ts", "pay_channel", "receipt_ts"]


def with_id(df: DataFrame, key: str = "tx_id") -> DataFrame:
    """Rows that can take part in matching: a non-null, non-empty id."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def _order_fields(orders: DataFrame, key: str) -> DataFrame:
    return orders.select(F.col(key).alias("tx_id"), F.col("seq").alias("order_seq"),
                         "order_id", F.col("ts").alias("order_ts"))


def _receipt_fields(receipts: DataFrame, key: str) -> DataFrame:
    return receipts.select(F.col(key).alias("tx_id"), F.col("seq").alias("receipt_seq"),
                           "pay_channel", F.col("ts").alias("receipt_ts"))


def match_all(orders: DataFrame, receipts: DataFrame, key: str = "tx_id") -> DataFrame:
    """Every pair of an order-side row and a receipt-side row with the same id, in either order.

    A sort-merge (or, when the runtime sees a small side, broadcast) join on the id.
    Adaptive execution splits skewed id partitions.
    """
    o = _order_fields(with_id(orders, key), key)
    r = _receipt_fields(with_id(receipts, key), key)
    return o.join(r, "tx_id", "inner").select(*MATCH_COLUMNS)


def match_within(orders: DataFrame, receipts: DataFrame, bound: int, key: str = "tx_id") -> DataFrame:
    """Pairs with the same id whose times differ by at most ``bound`` in either direction.

    Time is cut into slots of ``bound``, and each receipt also goes to the slots next to its own.
    The join is on id and slot, so a hot id's rows only meet those near in time.
    """
    width = max(1, bound)
    o = _order_fields(with_id(orders, key), key).withColumn("_slot", F.expr(f"order_ts div {width} - int(order_ts % {width} < 0)"))
    r = _receipt_fields(with_id(receipts, key), key)
    own = F.expr(f"receipt_ts div {width} - int(receipt_ts % {width} < 0)")
    r = r.withColumn("_receipt_slot", F.explode(F.array(own - 1, own, own + 1)))
    cond = [o.tx_id == r.tx_id,
            o["_slot"] == r["_receipt_slot"],
            r.receipt_ts >= o.order_ts - F.lit(bound),
            r.receipt_ts <= o.order_ts + F.lit(bound)]
    return o.join(r, cond, "inner").select(o.tx_id, "order_seq", "receipt_seq", "order_id",
                                            "order_ts", "pay_channel", "receipt_ts")


def arrivals(orders: DataFrame, receipts: DataFrame, key: str = "tx_id",
             order_payload: Sequence[str] = ("order_id",),
             receipt_payload: Sequence[str] = ("pay_channel",)) -> DataFrame:
    """Both sides as one table of arrivals: ``tx_id, seq, side, ts`` plus each side's payload."""
    o = with_id(orders, key).select(F.col(key).alias("tx_id"), "seq", F.lit(ORDER_SIDE).alias("side"),
                                    "ts", *order_payload)
    r = with_id(receipts, key).select(F.col(key).alias("tx_id"), "seq", F.lit(RECEIPT_SIDE).alias("side"),
                                      "ts", *receipt_payload)
    return o.unionByName(r, allowMissingColumns=True)


def consume_once_flags(events: DataFrame, order: Sequence[str] = ("seq",),
                       buckets: int | None = None, copies: bool = False) -> DataFrame:
    """Mark each arrival ``matched`` or not under consume-once, with its partner in ``prev``.

    ``events`` has ``tx_id``, ``side`` and the ``order`` columns (unique per id). ``prev``
    is a struct of the id's previous arrival, null on its first one; ``rn`` is the
    arrival number within the id, ``anchor`` the latest anchor's number, and ``last``
    marks the id's last arrival. With
    ``copies=True``, arrivals repeating an id and ``order`` value are identical copies
    and count once.

    One two-level pass. Within each ``(id, bucket)``, a window gives the local row
    number, the previous row and the latest local anchor. The bucket's first row is
    left open, since whether it is an anchor depends on the bucket before. A small
    table with one row per ``(id, bucket)`` then carries across buckets the row offset,
    the previous bucket's last row, whether each bucket's first row is an anchor, and
    the latest anchor before the bucket. It is joined back once. Rows are shuffled once.
    """
    order = list(order)
    order_cols = [F.col(c) for c in order]
    payload = F.struct(*[F.col(c) for c in events.columns if c != "tx_id"])
    base, pairs = prepare_with_bound(events, ["tx_id"], order[0], buckets, None)
    if copies:
        base = drop_copies(base, order)

    w = Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select("*", F.count(F.lit(1)).over(upto).alias("_lrn"), F.lag(payload).over(w).alias("_lprev"))
    local_anchor = F.when(F.col("_lprev").isNotNull() & (F.col("_lprev")["side"] == F.col("side")), F.col("_lrn"))
    local = local.select("*", F.max(local_anchor).over(upto).alias("_lanchor"),
                         F.lead(F.lit(True)).over(w).isNull().alias("_bucket_end"))

    ordered = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], payload.alias("v"))
    # Cold ids sit whole in one window partition and need no prefix. The filter is on a
    # partition column, so only hot rows reach the totals branch.
    totals = local.where(F.col(BUCKET) != COLD).groupBy(KEY, BUCKET).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col("side").alias("side")))
        ["side"].alias("_first_side"),
        F.max(ordered)["v"].alias("_last"),
        F.max(local_anchor).alias("_bmax"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    step = totals.select(
        KEY, BUCKET, "_bmax",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.last("_last").over(before).alias("_plast"),
        "_first_side")
    step = step.withColumn("_first_anchor",
                           F.col("_plast").isNull() | (F.col("_plast")["side"] == F.col("_first_side")))
    step = step.withColumn("_banchor", F.greatest(F.when(F.col("_first_anchor"), F.col("_off") + 1),
                                                  F.col("_bmax") + F.col("_off")))
    whole = Window.partitionBy(KEY).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix = step.select(KEY, BUCKET, "_off", "_plast", "_first_anchor",
                         F.max("_banchor").over(before).alias("_panchor"),
                         (F.col(BUCKET) == F.max(BUCKET).over(whole)).alias("_final_bucket"))

    joined = local.join(bounded_broadcast(prefix, pairs), [KEY, BUCKET], "left")
    # Rows of cold ids find no prefix: no rows before them, and their first row is an anchor.
    off = F.coalesce(F.col("_off"), F.lit(0))
    first_anchor = F.coalesce(F.col("_first_anchor"), F.lit(True))
    rn = F.col("_lrn") + off
    anchor = F.greatest(F.col("_panchor"), F.when(first_anchor, off + 1), F.col("_lanchor") + off)
    # The id's last arrival ends its bucket, and the bucket is the id's last (cold ids have one).
    last = F.col("_bucket_end") & F.coalesce(F.col("_final_bucket"), F.lit(True))
    out = joined.select(*base.columns,
                        rn.alias("rn"),
                        F.coalesce(F.col("_lprev"), F.col("_plast")).alias("prev"),
                        anchor.alias("anchor"),
                        last.alias("last"))
    return out.withColumn("matched", ((F.col("rn") - F.col("anchor")) % 2) == 1)


def consume_once(orders: DataFrame, receipts: DataFrame, key: str = "tx_id",
                 buckets: int | None = None) -> DataFrame:
    """Consume-once matches, one row per match, in the columns of :data:`MATCH_COLUMNS`."""
    flags = consume_once_flags(arrivals(orders, receipts, key), buckets=buckets)
    return matches_from_flags(flags)


def matches_from_flags(flags: DataFrame, order_seq: str = "seq") -> DataFrame:
    """Turn flagged arrivals into match rows: the order row and the receipt row of each pair."""
    hit = flags.where("matched")
    is_receipt = F.col("side") == RECEIPT_SIDE

    def pick(order_value, receipt_value):
        return F.when(is_receipt, receipt_value).otherwise(order_value)

    prev = F.col("prev")
    return hit.select(
        "tx_id",
        pick(F.col(order_seq), prev[order_seq]).alias("order_seq"),
        pick(prev[order_seq], F.col(order_seq)).alias("receipt_seq"),
        pick(F.col("order_id"), prev["order_id"]).alias("order_id"),
        pick(F.col("ts"), prev["ts"]).alias("order_ts"),
        pick(prev["pay_channel"], F.col("pay_channel")).alias("pay_channel"),
        pick(prev["ts"], F.col("ts")).alias("receipt_ts"),
    )


def pending(flags: DataFrame) -> DataFrame:
    """Rows still waiting after all input: an id's last arrival, unless it completed a match.

    The matching pass marks each id's last arrival, so this is a filter with no shuffle.
    """
    cols = [c for c in flags.columns if c not in (KEY, BUCKET, "prev", "rn", "anchor", "matched", "last")]
    return flags.where(F.col("last") & ~F.col("matched")).select(*cols)
