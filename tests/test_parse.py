"""Strict line parsing: field counts, white space, signs, overflow and text kept as written."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_fields
from rivulet.plans.feeds import LAYOUTS, all_feeds_checked

SENSOR = LAYOUTS["sensor"]

# Made-up sensor lines covering the malformed shapes seen in collected feeds.
CASES = [
    ("ws_1,1780272000000,74", ("ws_1", 1780272000000, 74)),
    ("ws_1, 1780272000000 ,\t74\r", ("ws_1", 1780272000000, 74)),
    ("ws_1,+5,-7", ("ws_1", 5, -7)),
    ("ws_1,5,7,surplus,,", ("ws_1", 5, 7)),
    (" ws_1 ,5,7", (" ws_1 ", 5, 7)),
    (",5,7", ("", 5, 7)),
    ("ws_1,5", None),
    ("", None),
    ("ws_1,5,", None),
    ("ws_1,5,1.5", None),
    ("ws_1,5,2147483648", None),
    ("ws_1,9223372036854775808,1", None),
    ("ws_1,5,1e3", None),
    ("ws_1,5,+", None),
    ("ws_1,5,７", None),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_sensor_line(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    typed, reason = parse_fields(F.col("line"), SENSOR)
    row = df.select(*typed, reason.alias("reason")).collect()[0]
    if expected is None:
        assert row.reason
    else:
        assert row.reason is None
        assert (row.id, row.ts, row.vc) == expected


def test_empty_trailing_text_field_stays_empty(spark):
    df = spark.createDataFrame([("1,create,,1780272000",)], "line string")
    typed, reason = parse_fields(F.col("line"), LAYOUTS["order"])
    row = df.select(*typed, reason.alias("reason")).collect()[0]
    assert row.reason is None and row.tx_id == "" and row.ts == 1780272000


def test_each_feed_checked_by_its_own_layout(spark):
    rows = [("sensor", 1, "a,1,2"), ("receipt", 1, "tx,card,5"), ("order", 1, "tx,card,5"),
            ("behavior", 1, "1,2,3,pv,4"), ("adclick", 1, "1,2,p,c"), ("other", 1, "x")]
    df = spark.createDataFrame(rows, "feed string, offset long, line string")
    got = {r.feed: r.reason is None for r in all_feeds_checked(df).collect()}
    assert got == {"sensor": True, "receipt": True, "order": False, "behavior": True,
                   "adclick": False, "other": False}


def test_staged_parse_agrees_with_expression_form(spark):
    from rivulet.functions.parse import parse_columns
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "n long, line string")
    staged = {r.n: (r.id, r.ts, r.vc, r.reason is None) for r in parse_columns(df, SENSOR).collect()}
    typed, reason = parse_fields(F.col("line"), SENSOR)
    single = {r.n: (r.id, r.ts, r.vc, r.reason is None) for r in df.select("n", *typed, reason.alias("reason")).collect()}
    assert staged == single
    for n, (line, expected) in enumerate(CASES):
        assert staged[n][3] == (expected is not None), line
