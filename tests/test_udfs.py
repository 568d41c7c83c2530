"""User-function operators against brute-force Python and their built-in equivalents."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from rivulet.operators import reconcile
from rivulet.operators.udfs import apply_scalar, co_process, expand, ordered_fold
from rivulet.plans import sensors
from rivulet.plans.feeds import FIELD_SCHEMA, split_fields_builtin, split_line_fields


def polynomial_hash(values):
    acc = None
    for v in values:
        acc = v % sensors.HASH_MODULUS if acc is None else (acc * 31 + v) % sensors.HASH_MODULUS
    return acc


def readings(spark, seed=3, n=500):
    rng = random.Random(seed)
    rows = [(s, rng.choice(["hot"] * 8 + ["a", "b", "c"]), 0, rng.choice([rng.randint(-10**9, 2 * 10**9), 7]))
            for s in rng.sample(range(100 * n), n)]
    return rows, spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


def brute_fold(rows):
    by_key = {}
    for seq, key, _, vc in sorted(rows):
        by_key.setdefault(key, []).append(vc)
    return {k: (len(v), polynomial_hash(v)) for k, v in by_key.items()}


def test_ordered_fold_with_merge_equals_brute_force(spark):
    rows, df = readings(spark)
    out = ordered_fold(df, ["id"], "seq", "vc", sensors.hash_zero, sensors.hash_step, sensors.FOLD_STATE,
                       merge=sensors.hash_merge, buckets=6)
    assert {r.id: (r.n, r.fold) for r in out.collect()} == brute_fold(rows)


def test_ordered_fold_without_merge_equals_brute_force(spark):
    rows, df = readings(spark, seed=4)
    out = ordered_fold(df, ["id"], "seq", "vc", sensors.hash_zero, sensors.hash_step, sensors.FOLD_STATE)
    assert {r.id: (r.n, r.fold) for r in out.collect()} == brute_fold(rows)


def test_scalar_udf_equals_expression(spark):
    df = spark.createDataFrame([(1, 46341), (2, None), (3, -5)], "seq long, vc int")
    out = apply_scalar(df, sensors.square_series, "vc", "r", "bigint").orderBy("seq").collect()
    assert [r.r for r in out] == [2147488281, None, 25]


def test_expand_equals_builtin_split(spark):
    # made-up raw lines, including an empty line and empty fields
    lines = spark.createDataFrame([("f", 1, "a,b,,c"), ("f", 2, ""), ("f", 3, "x,")],
                                  "feed string, offset long, line string")
    by_udf = sorted(tuple(r) for r in expand(lines, split_line_fields, FIELD_SCHEMA, keep=("feed", "offset")).collect())
    builtin = sorted(tuple(r) for r in split_fields_builtin(lines).collect())
    assert by_udf == builtin
    assert len(by_udf) == 4 + 1 + 2


def two_inputs(spark, seed=5):
    rng = random.Random(seed)
    ids = ["hot"] * 4 + ["a", "b", "c"]
    orders = [(s, 10 * s, "pay", rng.choice(ids), s) for s in rng.sample(range(0, 900, 2), 200)]
    receipts = [(s, rng.choice(ids), "card", s) for s in rng.sample(range(1, 900, 2), 150)]
    return (spark.createDataFrame(orders, "seq long, order_id long, event_type string, tx_id string, ts long"),
            spark.createDataFrame(receipts, "seq long, tx_id string, pay_channel string, ts long"))


def match_order(waiting, row):
    """Consume-once as a caller would write it: a waiting receipt is used up, else the order waits."""
    if waiting and waiting[0] == "receipt":
        return None, [(row.tx_id, row.seq, waiting[1])]
    return ("order", row.seq), []


def match_receipt(waiting, row):
    if waiting and waiting[0] == "order":
        return None, [(row.tx_id, waiting[1], row.seq)]
    return ("receipt", row.seq), []


def test_co_process_matches_as_consume_once_does(spark):
    orders, receipts = two_inputs(spark)
    out = StructType([StructField("tx_id", StringType()), StructField("order_seq", LongType()), StructField("receipt_seq", LongType())])
    got = co_process({"order": orders, "receipt": receipts}, "tx_id", "seq", {"order": match_order, "receipt": match_receipt}, out)
    want = reconcile.consume_once(orders, receipts).select("tx_id", "order_seq", "receipt_seq")
    assert sorted(got.collect()) == sorted(want.collect())


def test_co_process_gives_each_key_whole_and_in_order(spark):
    left = spark.createDataFrame([(3, "a"), (1, "a"), (2, None), (5, "a")], "seq long, k string")
    right = spark.createDataFrame([(3, "a", 2**53 + 1), (4, "b", None)], "seq long, k string, v long")

    def note(state, row):
        return (state or []) + [f"{row.side}{row.seq}:{row.v}"], []

    out = StructType([StructField("k", StringType()), StructField("seen", StringType())])
    got = co_process({"l": left, "r": right}, "k", "seq", {"l": note, "r": note}, out, finish=lambda k, seen: [(k, " ".join(seen))])
    assert {tuple(r) for r in got.collect()} == {(None, "l2:None"), ("a", f"l1:None l3:None r3:{2**53 + 1} l5:None"), ("b", "r4:None")}
    assert co_process({"l": left.limit(0), "r": right.limit(0)}, "k", "seq", {"l": note, "r": note}, out).count() == 0


def test_whole_numbers_stay_exact_next_to_nulls(spark):
    large = 2**53 + 1
    df = spark.createDataFrame([(1, "a", None), (2, "a", large), (3, "b", large)], "seq long, id string, v long").coalesce(1)
    scalar = apply_scalar(df, lambda s: s, "v", "r", "bigint")
    assert {r.seq: r.r for r in scalar.collect()} == {1: None, 2: large, 3: large}
    schema = StructType([StructField("seq", LongType()), StructField("v", LongType())])
    assert {tuple(r) for r in expand(df, lambda r: [(r["v"],)], schema, keep=["seq"]).collect()} == {(1, None), (2, large), (3, large)}
    last = StructType([StructField("last", LongType())])
    folded = ordered_fold(df, ["id"], "seq", "v", lambda: (None,), lambda state, v: (v,), last)
    assert {tuple(r) for r in folded.collect()} == {("a", large), ("b", large)}
