"""A caller's own fold and two-input logic on streams: like the batch form, however the rows are cut into batches."""

import os
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rivulet.operators import reconcile, rolling
from rivulet.plans import payments
from rivulet.schemas import ORDER_EVENTS, PAYMENT_RECEIPTS, WATER_READINGS
from rivulet.streaming import jobs, matching, ordered
from rivulet.streaming.tables import run_available
from tests.test_streaming import in_two_runs, reading_rows, rows_of


def test_fold_equals_the_running_aggregates(spark, scratch):
    rows = reading_rows(8)
    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)}, lambda s, c, o: jobs.run_ordered_fold(s["r"], c, o))
    df = spark.createDataFrame(rows, WATER_READINGS)
    for fn, column in ((rolling.rolling_sum, "vc_sum"), (rolling.rolling_min, "vc_min"), (rolling.rolling_max, "vc_max")):
        assert rows_of(got, ["seq", "id", column]) == rows_of(fn(df, "id", "vc", column), ["seq", "id", column])


def test_a_hot_key_comes_in_pieces_and_in_order(spark, scratch):
    rows = spark.range(30_000).selectExpr("30000 - id AS seq", "'hot' AS id", "id AS ts", "int(id) AS vc")
    folder = os.path.join(scratch, "in")
    rows.repartition(5).write.parquet(folder)
    stream = jobs.read_stream_folder(spark, folder, rows.schema, None)
    seen = jobs.run_ordered_fold(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out"),
                                 fold=lambda before, row: (row.seq if before is None or row.seq == before[0] + 1 else -9**9, 0, 0))
    assert seen.selectExpr("count(*)", "min(vc_sum)", "max(vc_sum)").first() == (30_000, 1, 30_000)


def test_many_keys_share_few_groups_and_keep_their_own_states(spark, scratch):
    keys = 3 * ordered.KEY_GROUPS
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    state = StructType([StructField("n", LongType()), StructField("total", LongType())])

    def step(before, row):
        n, total = before or (0, None)
        after = n + 1, row.vc if total is None else total + row.vc
        return after, [(row.id, *after)]

    emitted = StructType([StructField("id", StringType()), *state.fields])
    for batch in range(2):
        rows = spark.range(keys).selectExpr(f"id + {batch * keys} AS seq", "nullif(string(id), '7') AS id", "id AS ts", f"int(id) + {batch} AS vc")
        rows.write.mode("append").parquet(folder)
        stream = ordered.process_stream(jobs.read_stream_folder(spark, folder, rows.schema, None), "id", ["seq"], step, emitted, state)
        with ordered.sorted_batches(spark):
            query = run_available(stream.writeStream.format("parquet").option("path", out), os.path.join(scratch, "ck"))
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= ordered.KEY_GROUPS
    got = {tuple(r) for r in spark.read.schema(emitted).parquet(out).collect()}
    assert got == {(None if k == 7 else str(k), *after) for k in range(keys) for after in ((1, k), (2, 2 * k + 1))}


def test_a_row_that_comes_too_late_stops_the_stream(spark, scratch):
    folder = os.path.join(scratch, "in")
    for seq in (5, 4):
        spark.createDataFrame([(seq, "a", 1, 1)], WATER_READINGS).write.mode("append").parquet(folder)
        stream = jobs.read_stream_folder(spark, folder, WATER_READINGS, None)
        if seq == 5:
            jobs.run_ordered_fold(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    with pytest.raises(Exception, match="came after"):
        jobs.run_ordered_fold(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    assert spark.conf.get(ordered.SORT_CHECK, "true") == "true"


def brute_counts(orders, receipts):
    counts, out = {}, []
    for seq, side, tx_id in sorted([(r[0], "order", r[3]) for r in orders] + [(r[0], "receipt", r[1]) for r in receipts]):
        if tx_id:
            counts.setdefault(tx_id, {"order": 0, "receipt": 0})[side] += 1
            out.append((side, seq, tx_id, counts[tx_id]["order"], counts[tx_id]["receipt"]))
    return sorted(out)


@pytest.mark.parametrize("ahead", [0, 3])
def test_two_inputs_give_one_result_whoever_is_ahead(spark, scratch, ahead):
    rng = random.Random(9)
    ids = ["hot"] * 3 + ["a", "b", None, ""]
    orders = [(s, None, "pay", rng.choice(ids), s) for s in range(0, 300, 3)]
    receipts = [(s, rng.choice(ids), "card", s) for s in range(0, 300, 2)]
    folders = {name: os.path.join(scratch, name) for name in ("orders", "receipts")}
    runs = 4 + ahead
    for run in range(runs):
        # Receipts come `ahead` runs after the orders they belong between.
        for name, rows, part, schema in (("orders", orders, run, ORDER_EVENTS), ("receipts", receipts, run - ahead, PAYMENT_RECEIPTS)):
            some = [r for r in rows if part * 75 <= r[0] < part * 75 + 75]
            spark.createDataFrame(some, schema).repartition(2).write.mode("append").parquet(folders[name])
        found = jobs.run_transaction_counts(jobs.read_stream_folder(spark, folders["orders"], ORDER_EVENTS, None),
                                            jobs.read_stream_folder(spark, folders["receipts"], PAYMENT_RECEIPTS, None),
                                            os.path.join(scratch, "ck"), os.path.join(scratch, "out"), complete=run == runs - 1)
    assert found.columns == payments.RUNNING_COUNT_SCHEMA.fieldNames()
    assert sorted(map(tuple, found.collect())) == brute_counts(orders, receipts)


def test_matches_so_far_equal_the_batch_form_when_one_input_is_ahead(spark, scratch):
    rng = random.Random(6)
    orders = [(s, rng.choice([None, 2**60 + s]), "pay", rng.choice("aab"), s) for s in range(0, 200, 2)]
    receipts = [(s, rng.choice("aab"), rng.choice([None, "card"]), s) for s in range(1, 200, 2)]
    folders = {name: os.path.join(scratch, name) for name in ("orders", "receipts")}
    # All orders come before the first receipt, and then the receipts in two parts.
    for order_rows, receipt_rows, had in ((orders, [], 0), ([], receipts[:50], 50), ([], receipts[50:], 100)):
        for name, rows, schema in (("orders", order_rows, ORDER_EVENTS), ("receipts", receipt_rows, PAYMENT_RECEIPTS)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(folders[name])
        found = matching.run_reconcile(jobs.read_stream_folder(spark, folders["orders"], ORDER_EVENTS, None),
                                       jobs.read_stream_folder(spark, folders["receipts"], PAYMENT_RECEIPTS, None),
                                       os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
        want = reconcile.consume_once(spark.createDataFrame(orders, ORDER_EVENTS), spark.createDataFrame(receipts[:had], PAYMENT_RECEIPTS))
        assert rows_of(found, reconcile.MATCH_COLUMNS) == rows_of(want, reconcile.MATCH_COLUMNS)


def test_alarms_equal_brute_force(spark, scratch):
    rng = random.Random(4)
    rows = [(s, rng.choice(["a", "a", "b"]), rng.choice([None, s, s, s, s, s - 40]), rng.choice([None, *range(30)])) for s in range(600)]
    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)}, lambda s, c, o: jobs.run_level_alarms(s["r"], c, o, alarm_at=2))
    want = []
    for sensor in "ab":
        counted = []
        for seq, _, ts, vc in [r for r in rows if r[1] == sensor]:
            if None not in (ts, vc) and (not counted or ts > counted[-1][1]):
                counted.append((seq, ts, vc))
        levels = [vc for _, _, vc in counted]
        for i in range(2, len(counted)):
            if levels[i - 2] < levels[i - 1] < levels[i] and (i == 2 or levels[i - 3] >= levels[i - 2]):
                want.append((counted[i][0], sensor, *counted[i][1:], *counted[i - 2][1:]))
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)
