"""Whole jobs whose results have no single SQL statement: estimates, quarantine, writers and plans."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import clickstream, feeds, payments, sensors
from rivulet.sources.tables import from_elements, from_records


def folder(data_dir, scale="odd"):
    return os.path.join(data_dir, scale)


def test_approx_visitors_within_five_percent(spark, data_dir):
    f = folder(data_dir, "sf0.01")
    estimate = clickstream.approx_unique_visitors(spark, f).collect()[0].uv_estimate
    exact = clickstream.page_view_and_visitor_totals(spark, f).collect()[0].uv_count
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_visitors_ignore_repeats_and_partitioning(spark, data_dir):
    f = folder(data_dir, "sf0.01")
    views = clickstream.page_view_rows(clickstream.behavior(spark, f))
    once = views.agg(F.approx_count_distinct("user_id", 0.01)).collect()[0][0]
    doubled = views.unionByName(views).repartition(7).agg(F.approx_count_distinct("user_id", 0.01)).collect()[0][0]
    assert once == doubled


def test_quarantine_reports_every_line_once(spark, data_dir):
    f = folder(data_dir)
    out = feeds.raw_feed_quarantine(spark, f)
    lines = feeds.raw_lines(spark, f).select("feed", "offset").distinct().count()
    assert out.count() == lines == out.select("feed", "offset").distinct().count()
    assert out.where("valid = (reason IS NULL)").count() == lines
    assert out.where("NOT valid").count() > 0


def test_quarantine_counts_agree_with_typed_tables(spark, data_dir):
    f = folder(data_dir)
    counts = {r.feed: (r.valid, r.rejected) for r in feeds.raw_feed_counts(spark, f).collect()}
    for feed in feeds.LAYOUTS:
        typed, rejects = feeds.ingest(spark, f, feed)
        assert counts[feed] == (typed.count(), rejects.count())


def test_strict_mode_fails_on_rejects(spark, data_dir):
    _, rejects = feeds.ingest(spark, folder(data_dir), "sensor")
    with pytest.raises(feeds.RejectedLines):
        feeds.ensure_no_rejects(rejects, "sensor")


def test_write_quarantine_writes_all_tables(spark, data_dir, scratch):
    f = folder(data_dir, "sf0.001")
    counts = {r.feed: r.valid for r in feeds.write_quarantine(spark, f, scratch).collect()}
    for feed in feeds.LAYOUTS:
        assert spark.read.parquet(os.path.join(scratch, feed)).count() == counts[feed]
    assert spark.read.parquet(os.path.join(scratch, "rejects")).where("reason IS NULL").count() == 0


def test_database_rejects_and_rows_cover_every_reading(spark, data_dir):
    f = folder(data_dir)
    rows = sensors.rows_to_database(spark, f).count()
    rejects = sensors.database_rejects(spark, f)
    assert rows + rejects.count() == sensors.readings(spark, f).count()
    assert rejects.where("reason IS NULL").count() == 0


def test_level_store_merge_is_idempotent(spark, data_dir):
    f = folder(data_dir)
    from rivulet.operators import upsert
    once = sensors.level_store_merge(spark, f)
    valid = sensors.readings(spark, f).where(sensors.store_reason().isNull())
    twice = upsert.upsert(once, valid, ["id", "ts"], ["vc"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_match_messages_name_order_and_transaction(spark, data_dir):
    out = payments.export_match_messages(spark, folder(data_dir)).collect()
    shown = [("null" if r.order_id is None else str(r.order_id), r.tx_id, r.message) for r in out]
    assert out and all(m is not None and o in m and t in m for o, t, m in shown)


def test_echo_text_files(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    # made-up feed file with a carriage return kept inside a line
    with open(os.path.join(src, "sensor.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a,1,2\r\nb,3,4\n")
    lines = feeds.echo_text_files(spark, src, dst)
    assert sorted(r.value for r in lines.collect()) == ["a,1,2\r", "b,3,4"]
    assert os.path.isdir(os.path.join(dst, "feed=sensor.txt"))


def test_records_and_elements_sources(spark):
    rows = [("a", 1, None), ("a", 1, None), (None, None, 3)]
    df = from_records(spark, rows, "id string, ts long, vc int", partitions=2)
    assert sorted(map(tuple, df.collect()), key=str) == sorted(rows, key=str) and df.rdd.getNumPartitions() == 2
    el = from_elements(spark, [1, 2], [3], [4, 5, 6])
    assert sorted(len(r.value) for r in el.collect()) == [1, 2, 3]


def test_expression_jobs_stay_on_the_jvm(spark, data_dir):
    f = folder(data_dir, "sf0.001")
    for job in (sensors.map_project, sensors.flat_map, sensors.rolling_sum, clickstream.page_views,
                payments.reconcile_consume_once, feeds.ingest_user_behavior):
        plan = job(spark, f)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = clickstream.page_views(spark, folder(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<seq:bigint,behavior:string>" in plan


def valid_by_hand(feed, line):
    """The strict field rules written out in plain Python, as an independent check."""
    layout = feeds.LAYOUTS.get(feed)
    if layout is None or line == "":
        return False
    fields = line.split(",")
    if len(fields) < len(layout):
        return False
    limits = {"int": 2 ** 31, "bigint": 2 ** 63}
    for text, (_, dtype) in zip(fields, layout):
        if dtype == "string":
            continue
        t = text.strip(" \t\r\n\f\v")
        digits = t[1:] if t[:1] in "+-" and t else t
        if not digits or not all("0" <= c <= "9" for c in digits):
            return False
        value = int(t)
        if not -limits[dtype] <= value < limits[dtype]:
            return False
    return True


def test_quarantine_matches_plain_python_rules(spark, data_dir):
    f = folder(data_dir)
    got = {(r.feed, r.offset): r.valid for r in feeds.raw_feed_quarantine(spark, f).collect()}
    lines = feeds.raw_lines(spark, f).collect()
    want = {(r.feed, r.offset): valid_by_hand(r.feed, r.line) for r in lines}
    assert got == want


def test_command_line_lists_and_runs_jobs(spark, data_dir, scratch, capsys):
    from rivulet import cli
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "payments.reconcile_consume_once" in listed and "feeds.raw_feed_quarantine" in listed
    out = os.path.join(scratch, "totals")
    assert cli.main(["run", "clickstream.ad_click_totals", folder(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == clickstream.ad_click_totals(spark, folder(data_dir, "sf0.001")).count()
    assert cli.main(["run", "no.such_job", "x", "y"]) == 2


def test_delivery_jobs_write_their_outputs(spark, data_dir, scratch):
    f = folder(data_dir, "sf0.001")
    counts = feeds.load_feed(spark, f, "sensor", os.path.join(scratch, "sensor")).collect()[0]
    typed, rejects = feeds.ingest(spark, f, "sensor")
    assert (counts.valid, counts.rejected) == (typed.count(), rejects.count())
    if rejects.count():
        with pytest.raises(feeds.RejectedLines):
            feeds.load_feed(spark, f, "sensor", os.path.join(scratch, "strict"), strict=True)
        assert not os.path.exists(os.path.join(scratch, "strict", "typed"))
    feeds.write_page_view_lines(spark, f, os.path.join(scratch, "pv"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "pv")).collect()]
    assert sorted(int(x.split("> ")[1]) for x in lines) == list(range(1, len(lines) + 1))
    payments.write_match_messages(spark, f, os.path.join(scratch, "msg"))
    assert spark.read.text(os.path.join(scratch, "msg")).count() == payments.reconcile_consume_once(spark, f).count()
