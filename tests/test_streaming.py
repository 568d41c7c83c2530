"""Streams equal their batch forms, replayed in arrival order over several micro-batches with a
restart from the checkpoint half way."""

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.operators import reconcile, rolling, upsert
from rivulet.plans import clickstream
from rivulet.schemas import ORDER_EVENTS, PAYMENT_RECEIPTS, USER_BEHAVIOR, WATER_READINGS
from rivulet.sources.custom import FeedLineSource, read_feed_lines
from rivulet.streaming import jobs, matching


def land(folder, schema, rows, cuts, first, last):
    """Write the rows of arrival ranges ``first..last-1`` as files with rising mtimes.

    ``cuts`` are arrival positions shared by all inputs landed together, so micro-batch k
    of every input covers the same range.
    """
    os.makedirs(folder, exist_ok=True)
    names = schema.fieldNames()
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])
    base = time.time() - 10_000
    for k in range(first, last):
        chunk = [r for r in rows if cuts[k] < r[0] <= cuts[k + 1]]
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in chunk], schema=arrow)
        path = os.path.join(folder, f"part-{k:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + k * 10, base + k * 10))


def in_two_runs(spark, scratch, inputs, run, pieces=4):
    """``inputs``: name -> (schema, rows). Runs on the first half of the files, then on all."""
    seqs = sorted(r[0] for _, rows in inputs.values() for r in rows)
    cuts = [-1] + [seqs[(len(seqs) * k) // pieces - 1] for k in range(1, pieces)] + [seqs[-1]]
    result = None
    for first, last in ((0, pieces // 2), (pieces // 2, pieces)):
        streams = {}
        for name, (schema, rows) in inputs.items():
            folder = os.path.join(scratch, "landing", name)
            land(folder, schema, rows, cuts, first, last)
            streams[name] = jobs.read_stream_folder(spark, folder, schema)
        result = run(streams, os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"))
    return result


def reading_rows(seed=1, n=120):
    rng = random.Random(seed)
    return [(s, rng.choice(["hot", "hot", "hot", "a", "b"]), s * 1000, rng.choice([None, rng.randint(-50, 2000000000)]))
            for s in rng.sample(range(10 * n), n)]


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_keyed_aggregate_stream_equals_batch(spark, scratch):
    rows = reading_rows()
    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)},
                      lambda s, c, o: jobs.run_keyed_aggregate(s["r"], c, o))
    want = rolling.keyed_final(spark.createDataFrame(rows, WATER_READINGS), "id", "vc")
    cols = ["id", "readings", "vc_sum", "vc_min", "vc_max"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_rolling_reduce_stream_equals_batch(spark, scratch):
    rows = reading_rows(2)
    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)},
                      lambda s, c, o: jobs.run_rolling_reduce(s["r"], c, o))
    want = rolling.rolling_reduce_subtract(spark.createDataFrame(rows, WATER_READINGS), "id", "vc", ["ts"])
    assert rows_of(got, ["seq", "id", "ts", "vc"]) == rows_of(want, ["seq", "id", "ts", "vc"])


def test_reconcile_stream_finds_matches_split_across_batches(spark, scratch):
    rng = random.Random(3)
    seqs = rng.sample(range(2000), 160)
    orders, receipts = [], []
    for s in seqs:
        tx = rng.choice(["hot"] * 3 + [f"t{i}" for i in range(15)] + [""])
        if rng.random() < 0.5:
            orders.append((s, 100 + s, "pay", tx, 1000 + s))
        else:
            receipts.append((s, tx, "card", 5000 + s))
    got = in_two_runs(spark, scratch, {"o": (ORDER_EVENTS, orders), "r": (PAYMENT_RECEIPTS, receipts)},
                      lambda s, c, o: matching.run_reconcile(s["o"], s["r"], c, o))
    want = reconcile.consume_once(spark.createDataFrame(orders, ORDER_EVENTS),
                                  spark.createDataFrame(receipts, PAYMENT_RECEIPTS), buckets=3)
    cols = reconcile.MATCH_COLUMNS
    assert rows_of(got, cols) == rows_of(want, cols)


def test_unique_visitors_and_page_views_stream(spark, scratch):
    rng = random.Random(4)
    rows = [(s, rng.choice([1, 2, 3, None, 999999]), 1, 1, rng.choice(["pv", "PV", " pv", "cart", None]), s)
            for s in range(200)]
    uv = in_two_runs(spark, os.path.join(scratch, "uv"), {"b": (USER_BEHAVIOR, rows)},
                     lambda s, c, o: jobs.run_unique_visitors(s["b"], c, o))
    pv = in_two_runs(spark, os.path.join(scratch, "pv"), {"b": (USER_BEHAVIOR, rows)},
                     lambda s, c, o: jobs.run_page_views(s["b"], c, o))
    batch = clickstream.page_view_rows(spark.createDataFrame(rows, USER_BEHAVIOR))
    assert uv.collect()[0].uv_count == batch.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert pv.collect()[0].pv_count == batch.count()


def test_level_store_merge_stream_equals_batch(spark, scratch):
    rng = random.Random(5)
    stored = [(f"s{i}", t, 1) for i in range(3) for t in range(3)]
    rows = [(s, rng.choice(["s0", "s1", "s9", "x" * 21, None]), rng.choice([0, 1, 5, None]), rng.choice([7, 8, None]))
            for s in rng.sample(range(1000), 80)]
    stored_df = spark.createDataFrame(stored, "id string, ts long, vc int")
    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)},
                      lambda s, c, o: jobs.run_level_store_merge(stored_df, s["r"], c, o))
    readings = spark.createDataFrame(rows, WATER_READINGS)
    valid = readings.where(upsert.store_reject_reason(["id", "ts"], ["vc"], {"id": 20}).isNull())
    want = upsert.upsert(stored_df, valid, ["id", "ts"], ["vc"])
    assert rows_of(got, ["id", "ts", "vc"]) == rows_of(want, ["id", "ts", "vc"])


@pytest.mark.parametrize("caps", [(None,), (40, None)])
def test_custom_source_resumes_without_repeats(spark, scratch, caps):
    # made-up sensor lines with repeated shipments and one malformed line
    rows = [("sensor", i, f"ws_{i % 3},{1000 + i},{i}") for i in range(1, 81)]
    rows += [("sensor", 5, "ws_2,1005,5"), ("other", 3, "x"), ("sensor", 81, "bad line")]
    path = os.path.join(scratch, "raw_lines.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(["feed", "offset", "line"], r)) for r in rows]), path)
    spark.dataSource.register(FeedLineSource)
    out = None
    for cap in caps:
        reader = spark.readStream.format("feed_lines").option("path", path).option("feed", "sensor")
        if cap is not None:
            reader = reader.option("max_offset", str(cap))
        from rivulet.plans.feeds import LAYOUTS
        lines = reader.load().selectExpr("'sensor' AS feed", "offset", "line")
        out = jobs.run_ingest(lines, LAYOUTS["sensor"], os.path.join(scratch, "ck"), os.path.join(scratch, "out"),
                              os.path.join(scratch, "rejects"))
    assert sorted(r.offset for r in out.collect()) == list(range(1, 81))


def test_count_streams_equal_batch(spark, scratch):
    from rivulet.schemas import AD_CLICKS, MARKETING_EVENTS
    rng = random.Random(6)
    clicks = [(s, 1, rng.choice([1, 2, None]), rng.choice(["north", "North", None]), "c", s) for s in range(150)]
    events = [(s, 1, rng.choice(["install", "Install", None]), rng.choice(["app_store", "web ", None]), s)
              for s in range(150)]
    got = in_two_runs(spark, os.path.join(scratch, "a"), {"a": (AD_CLICKS, clicks)},
                      lambda s, c, o: jobs.run_ad_clicks(s["a"], c, o))
    want = spark.createDataFrame(clicks, AD_CLICKS).groupBy("province", "ad_id").count()
    assert rows_of(got, ["province", "ad_id", "clicks"]) == rows_of(want, ["province", "ad_id", "count"])
    got = in_two_runs(spark, os.path.join(scratch, "m"), {"m": (MARKETING_EVENTS, events)},
                      lambda s, c, o: jobs.run_channel_counts(s["m"], c, o))
    want = clickstream.channel_totals(spark.createDataFrame(events, MARKETING_EVENTS))
    cols = ["channel", "behavior", "label", "events"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_kv_hash_stream_keeps_latest_and_writes_store(spark, scratch):
    rows = reading_rows(7)
    written = []

    def store(batch):
        written.extend((r.hash_key, r.field, r.value) for r in batch.collect())

    got = in_two_runs(spark, scratch, {"r": (WATER_READINGS, rows)},
                      lambda s, c, o: jobs.run_kv_hash(s["r"], c, o, store_writer=store))
    from rivulet.plans.sensors import latest_json
    want = latest_json(spark.createDataFrame(rows, WATER_READINGS))
    assert rows_of(got, ["field", "value"]) == rows_of(want, ["id", "json"])
    final = {}
    for key, field, value in written:
        final[(key, field)] = value
    assert {f: v for (_, f), v in final.items()} == {r.id: r.json for r in want.collect()}


def test_line_echo_streams_drop_repeated_shipments(spark, scratch):
    from rivulet.schemas import RAW_LINES
    # made-up raw lines; offsets 3 and 7 are shipped twice
    rows = [("sensor", i, f"line {i}\r") for i in range(1, 11)] + [("sensor", 3, "line 3\r"), ("sensor", 7, "line 7\r")]
    keyed = [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: r[1]))]
    schema_rows = [(feed, off, line) for _, feed, off, line in keyed]

    def land_lines(folder, first, last):
        os.makedirs(folder, exist_ok=True)
        base = time.time() - 10_000
        size = -(-len(schema_rows) // 4)
        for k in range(first, last):
            chunk = schema_rows[k * size:(k + 1) * size]
            table = pa.Table.from_pylist([{"feed": f, "offset": o, "line": t} for f, o, t in chunk])
            path = os.path.join(folder, f"part-{k:04d}.parquet")
            pq.write_table(table, path)
            os.utime(path, (base + k * 10, base + k * 10))

    folder = os.path.join(scratch, "landing")
    out = None
    for first, last in ((0, 2), (2, 4)):
        land_lines(folder, first, last)
        stream = jobs.read_stream_folder(spark, folder, RAW_LINES)
        out = jobs.run_line_echo(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    assert sorted((r.offset, r.text) for r in out.collect()) == [(i, f"line {i}\r") for i in range(1, 11)]
    messages = jobs.read_stream_folder(spark, folder, RAW_LINES).selectExpr("offset", "line AS value")
    echo = jobs.run_labelled_echo(messages, "kafka source", os.path.join(scratch, "ck2"), os.path.join(scratch, "out2"))
    rendered = [r.rendered for r in echo.collect()]
    assert sorted(rendered) == sorted(f"kafka source> line {i}\r" for i in range(1, 11))


def test_line_source_needs_no_state_to_drop_repeated_shipments(spark, scratch):
    # made-up sensor lines; every third is shipped twice
    rows = [{"feed": "sensor", "offset": i, "line": f"line {i}"} for i in [*range(60), *range(0, 60, 3)]]
    path = os.path.join(scratch, "raw_lines.parquet")
    pq.write_table(pa.Table.from_pylist(rows), path, row_group_size=16)
    for cap in (25, None):
        lines = read_feed_lines(spark, path, "sensor", max_offset=cap)
        echo = jobs.run_labelled_echo(lines.withColumnRenamed("line", "value"), "topic", os.path.join(scratch, "ck"),
                                      os.path.join(scratch, "out"), together=True)
    assert sorted((r.offset, r.value, r.rendered) for r in echo.collect()) == [(i, f"line {i}", f"topic> line {i}") for i in range(60)]
    assert not os.path.exists(os.path.join(scratch, "ck", "state"))


def test_shipped_lines_keep_their_text(spark):
    from rivulet.sources.text import shipped_lines
    rows = [("sensor\t7\ta\tb\r",), ("sensor\t8\t",), ("no feed",), ("a\tb\tc",), ("",)]
    got = shipped_lines(spark.createDataFrame(rows, "value string"))
    assert list(map(tuple, got.collect())) == [("sensor", 7, "a\tb\r"), ("sensor", 8, ""), (None, None, "no feed"), (None, None, "a\tb\tc"), (None, None, "")]


def test_text_folder_stream_resumes(spark, scratch):
    from rivulet.sources.text import read_line_stream
    from rivulet.streaming.tables import run_available
    folder, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    os.makedirs(folder)
    base = time.time() - 1000
    # made-up text files landing one after the other, one line ending in a carriage return
    for k, body in enumerate(["a\nb\r\n", "c\n", "d\ne\n"]):
        path = os.path.join(folder, f"f{k}.txt")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
        os.utime(path, (base + k * 10, base + k * 10))
        if k in (1, 2):
            stream = read_line_stream(spark, folder, files_per_batch=1)
            run_available(stream.writeStream.format("parquet").option("path", out), ck)
    got = sorted((r.file, r.value) for r in spark.read.parquet(out).collect())
    assert got == [("f0.txt", "a"), ("f0.txt", "b\r"), ("f1.txt", "c"), ("f2.txt", "d"), ("f2.txt", "e")]


def test_custom_source_batch_read_matches_table(spark, data_dir):
    from rivulet.plans.feeds import distinct_lines, raw_lines
    from rivulet.sources.custom import read_feed_lines
    folder = os.path.join(data_dir, "odd")
    lines = read_feed_lines(spark, os.path.join(folder, "raw_lines.parquet"), "sensor", stream=False, partitions=3)
    want = distinct_lines(raw_lines(spark, folder), "sensor").select("offset", "line")
    assert lines.rdd.getNumPartitions() == 3
    assert sorted(lines.collect()) == sorted(want.collect())


def test_custom_source_reads_each_row_group_once_whatever_the_gaps(spark, scratch):
    from rivulet.sources.custom import _max_offset, _pieces, read_feed_lines
    path, rows = os.path.join(scratch, "raw_lines.parquet"), []
    for i in range(600):  # far apart and in no order, with another feed between them
        rows += [("sensor", i * 7919 % 600 * 10**9, f"s{i}"), ("other", 10**13 + i, "x")]
    rows += rows[:2]  # shipped twice
    pq.write_table(pa.table([list(c) for c in zip(*rows)], names=["feed", "offset", "line"]), path, row_group_size=100)
    top = _max_offset(path, "sensor", None)
    assert top == 599 * 10**9
    pieces = _pieces(path, "sensor", -1, top, 4)
    read = [group for piece in pieces for group in piece.groups]
    assert len(pieces) <= 5 and len(read) == len(set(read)) == 13
    lines = read_feed_lines(spark, path, "sensor", stream=False)
    assert sorted((r.offset, r.line) for r in lines.collect()) == sorted({r[1:] for r in rows if r[0] == "sensor"})


def test_epoch_table_compacts_to_latest_rows(spark, scratch):
    from rivulet.streaming.tables import EpochTable
    table = EpochTable(os.path.join(scratch, "t"))
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    table.write_batch(spark.createDataFrame([("a", 2)], "k string, v long"), 1)  # a replayed batch
    out = table.compact(spark, ["k"], os.path.join(scratch, "compact"))
    assert sorted(tuple(r) for r in out.select("k", "v").collect()) == [("a", 2), ("b", 1)]


def test_matches_do_not_depend_on_how_batches_line_up(spark, scratch):
    large = 2**53 + 1
    orders = [(1, large, "pay", "t", 10), (5, None, "pay", "t", 50), (6, 8, "pay", "u", 60)]
    receipts = [(3, "t", "card", 30), (7, "t", "card", 70), (9, "u", "card", 90)]
    order_schema = "seq long, order_id long, event_type string, tx_id string, ts long"
    receipt_schema = "seq long, tx_id string, pay_channel string, ts long"
    folders = {name: os.path.join(scratch, name) for name in ("orders", "receipts")}
    # The receipts of each part arrive one run after the orders they belong between.
    for some_orders, some_receipts in ((orders[:2], []), (orders[2:], receipts[:1]), ([], receipts[1:])):
        spark.createDataFrame(some_orders, order_schema).write.mode("append").parquet(folders["orders"])
        spark.createDataFrame(some_receipts, receipt_schema).write.mode("append").parquet(folders["receipts"])
        found = matching.run_reconcile(jobs.read_stream_folder(spark, folders["orders"], order_schema, None),
                                       jobs.read_stream_folder(spark, folders["receipts"], receipt_schema, None),
                                       os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"))
    assert {(r.tx_id, r.order_seq, r.receipt_seq, r.order_id) for r in found.collect()} == {
        ("t", 1, 3, large), ("t", 5, 7, None), ("u", 6, 9, 8)}


def test_complete_inputs_are_matched_for_good_at_once(spark, scratch):
    order_schema = "seq long, order_id long, event_type string, tx_id string, ts long"
    receipt_schema = "seq long, tx_id string, pay_channel string, ts long"
    folders = {name: os.path.join(scratch, name) for name in ("orders", "receipts")}
    parts = (([(1, 7, "pay", "t", 10)], [(3, "t", "card", 30), (4, "u", "card", 40)]), ([(8, 9, "pay", "u", 80)], [(9, "v", "card", 90)]))
    for count, (orders, receipts) in enumerate(parts, 1):
        spark.createDataFrame(orders, order_schema).write.mode("append").parquet(folders["orders"])
        spark.createDataFrame(receipts, receipt_schema).write.mode("append").parquet(folders["receipts"])
        found = matching.run_reconcile(jobs.read_stream_folder(spark, folders["orders"], order_schema, None),
                                       jobs.read_stream_folder(spark, folders["receipts"], receipt_schema, None),
                                       os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"), complete=True)
        want = [("t", 1, 3), ("u", 8, 4)][:count]
        assert sorted((r.tx_id, r.order_seq, r.receipt_seq) for r in found.collect()) == want
        assert spark.read.parquet(os.path.join(scratch, "out")).count() == count
