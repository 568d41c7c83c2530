"""Consume-once matching equals a sequential model of the waiting-row rule."""

import itertools
import random

import pytest

from rivulet.operators import reconcile

ORDER_SCHEMA = "seq long, order_id long, event_type string, tx_id string, ts long"
RECEIPT_SCHEMA = "seq long, tx_id string, pay_channel string, ts long"


def sequential(arrivals):
    """Per id, at most one waiting row; a row meets a waiting row of the other side, or waits."""
    waiting, matches = {}, []
    for seq, tx, side in sorted(arrivals):
        w = waiting.get(tx)
        if w is not None and w[1] != side:
            o, r = (w[0], seq) if side == "receipt" else (seq, w[0])
            matches.append((tx, o, r))
            del waiting[tx]
        else:
            waiting[tx] = (seq, side)
    return sorted(matches), sorted((seq, tx, side) for tx, (seq, side) in waiting.items())


def frames(spark, arrivals):
    orders = [(s, 100 + s, "pay", tx, 1000 + s) for s, tx, side in arrivals if side == "order"]
    receipts = [(s, tx, "card", 2000 + s) for s, tx, side in arrivals if side == "receipt"]
    return (spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(receipts, RECEIPT_SCHEMA))


def run(spark, arrivals, buckets):
    o, r = frames(spark, arrivals)
    flags = reconcile.consume_once_flags(reconcile.arrivals(o, r), buckets=buckets)
    flags = flags.persist()
    got = sorted((m.tx_id, m.order_seq, m.receipt_seq) for m in reconcile.matches_from_flags(flags).collect())
    left = sorted((p.seq, p.tx_id, p.side) for p in reconcile.pending(flags).collect())
    flags.unpersist()
    return got, left


# Arrivals for one id, O = order, R = receipt, worked out by hand from the waiting-row rule.
HAND_CASES = [
    ("RO", [(2, 1)], []),
    ("OOR", [(2, 3)], []),
    ("ORR", [(1, 2)], [(3, "receipt")]),
    ("ORO", [(1, 2)], [(3, "order")]),
    ("ORRO", [(1, 2), (4, 3)], []),
]


@pytest.mark.parametrize("pattern,matches,left", HAND_CASES)
def test_hand_cases(spark, pattern, matches, left):
    arrivals = [(i + 1, "t", "order" if c == "O" else "receipt") for i, c in enumerate(pattern)]
    got, waiting = run(spark, arrivals, buckets=2)
    assert got == [("t", o, r) for o, r in matches]
    assert waiting == [(s, "t", side) for s, side in left]


def test_all_short_sequences(spark):
    """Every arrival pattern of length 1 to 6 at once, each under its own id."""
    arrivals, seq = [], 0
    for n in range(1, 7):
        for pattern in itertools.product("OR", repeat=n):
            tx = f"{n}-{''.join(pattern)}"
            for c in pattern:
                seq += 1
                arrivals.append((seq, tx, "order" if c == "O" else "receipt"))
    got = run(spark, arrivals, buckets=5)
    assert got == sequential(arrivals)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_with_hot_id(spark, seed):
    rng = random.Random(seed)
    arrivals = [(s, rng.choice(["hot"] * 5 + [f"t{i}" for i in range(20)]), rng.choice(["order", "receipt"]))
                for s in rng.sample(range(5000), 400)]
    assert run(spark, arrivals, buckets=7) == sequential(arrivals)


def test_unique_ids_equal_plain_join(spark):
    arrivals = [(1, "a", "order"), (2, "a", "receipt"), (3, "b", "receipt"), (4, "b", "order"), (5, "c", "order")]
    o, r = frames(spark, arrivals)
    once = sorted(tuple(x) for x in reconcile.consume_once(o, r).collect())
    joined = sorted(tuple(x) for x in reconcile.match_all(o, r).collect())
    assert once == joined and len(once) == 2


def test_empty_and_null_ids_take_no_part(spark):
    arrivals = [(1, "", "order"), (2, "", "receipt"), (3, None, "order"), (4, None, "receipt")]
    o, r = frames(spark, arrivals)
    assert reconcile.consume_once(o, r).count() == 0
    assert reconcile.match_all(o, r).count() == 0


def test_time_bound_is_two_sided(spark):
    o = spark.createDataFrame([(1, 10, "pay", "a", 1000), (2, 11, "pay", "b", 1000)], ORDER_SCHEMA)
    r = spark.createDataFrame([(3, "a", "card", 100), (4, "b", "card", 1901)], RECEIPT_SCHEMA)
    got = {m.tx_id for m in reconcile.match_within(o, r, 900).collect()}
    assert got == {"a"}
