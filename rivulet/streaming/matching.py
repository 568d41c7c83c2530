"""Consume-once matching of two live inputs, whatever batches their rows arrive in.

An id has at most one row waiting, for a partner from the other input. That row is the id's state, which
:mod:`rivulet.streaming.ordered` keeps together with those of other ids, so that many ids cost little more than a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rivulet.operators.reconcile import ORDER_SIDE, RECEIPT_SIDE, consume_once_flags, matches_from_flags, with_id
from rivulet.streaming.ordered import merged_inputs, run_co_process

# The row that waits: its input, position, time, and what a match reports of it.
WAITING = StructType([StructField("side", StringType()), StructField("seq", LongType()), StructField("ts", LongType()),
                      StructField("order_id", LongType()), StructField("pay_channel", StringType())])
MATCH = StructType([StructField("tx_id", StringType()), StructField("order_seq", LongType()), StructField("receipt_seq", LongType()),
                    StructField("order_id", LongType()), StructField("order_ts", LongType()), StructField("pay_channel", StringType()),
                    StructField("receipt_ts", LongType())])
NOBODY = (None,) * len(WAITING)


def take_order(waiting: tuple | None, row) -> tuple[tuple, list[tuple]]:
    """An order takes the receipt that waits, or waits itself in place of an earlier order."""
    side, seq, ts, _, pay_channel = waiting or NOBODY
    if side == RECEIPT_SIDE:
        return NOBODY, [(row.tx_id, row.seq, seq, row.order_id, row.ts, pay_channel, ts)]
    return (ORDER_SIDE, row.seq, row.ts, row.order_id, None), []


def take_receipt(waiting: tuple | None, row) -> tuple[tuple, list[tuple]]:
    """A receipt takes the order that waits, or waits itself in place of an earlier receipt."""
    side, seq, ts, order_id, _ = waiting or NOBODY
    if side == ORDER_SIDE:
        return NOBODY, [(row.tx_id, seq, row.seq, order_id, ts, row.pay_channel, row.ts)]
    return (RECEIPT_SIDE, row.seq, row.ts, None, row.pay_channel), []


def matches_ahead(held: DataFrame, released: DataFrame, matches: DataFrame) -> DataFrame:
    """The matches that rows held back make if nothing older comes.

    Of an id's ``released`` rows only the last can still wait, and it does unless it was matched.
    """
    ids = held.select("tx_id").distinct()
    last = released.join(ids, "tx_id", "left_semi").groupBy("tx_id").agg(
        F.max_by(F.struct(*held.columns), F.struct("seq", F.col("side") == RECEIPT_SIDE)).alias("last")).select("last.*")
    used = matches.select("tx_id", F.explode(F.array(
        F.struct(F.lit(ORDER_SIDE).alias("side"), F.col("order_seq").alias("seq")),
        F.struct(F.lit(RECEIPT_SIDE).alias("side"), F.col("receipt_seq").alias("seq")))).alias("row")).select("tx_id", "row.*")
    waiting = last.join(used, ["tx_id", "side", "seq"], "left_anti").select(*held.columns)
    return matches_from_flags(consume_once_flags(waiting.unionByName(held)))


def run_reconcile(orders: DataFrame, receipts: DataFrame, checkpoint: str, out: str, complete: bool = False) -> DataFrame:
    """Match what two live streams hold now; returns all matches so far.

    Each input must deliver its own rows in order. A row is matched for good once both inputs have passed it, since
    only then can nothing older come. The result also has the matches that later rows make as things stand,
    which takes a pass over all rows so far. With ``complete`` both inputs have delivered all up to their
    ends, so every row is matched for good and that pass has nothing to do.
    """
    inputs = {ORDER_SIDE: with_id(orders).select("seq", "tx_id", "ts", "order_id"),
              RECEIPT_SIDE: with_id(receipts).select("seq", "tx_id", "ts", "pay_channel")}
    final = run_co_process(inputs, "tx_id", "seq", {ORDER_SIDE: take_order, RECEIPT_SIDE: take_receipt}, MATCH, WAITING, checkpoint, out, complete)
    if complete:
        return final
    _, merged = merged_inputs(inputs, "seq", out)
    spark = final.sparkSession
    released = spark.read.schema(merged.schema).parquet(f"{merged.released.path}/*")
    return final.unionByName(matches_ahead(merged.held(spark), released, final))
