"""Small vectors worked out by hand for the row transforms and rolling aggregates."""

from pyspark.sql import functions as F

from rivulet.operators import layout, rolling, transforms
from rivulet.operators.combine import SchemaMismatch, connect, side_of, union_all

READING = "seq long, id string, ts long, vc int"


def numbers(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq long, vc int")


def col_of(df, name):
    return [r[name] for r in df.orderBy("seq", *([c for c in ("pos",) if c in df.columns])).collect()]


def test_map_squares_without_overflow(spark):
    df = numbers(spark, [1, 2, 3, 4, 5, 46341, None, -3])
    out = transforms.map_project(df, "vc", "sq")
    assert col_of(out, "sq") == [1, 4, 9, 16, 25, 2147488281, None, 9]


def test_flat_map_square_then_cube(spark):
    df = numbers(spark, [1, 2, 3, 4, 5, 1291, 2000000000])
    out = transforms.flat_map(df, transforms.powers(F.col("vc")))
    vals = [int(v) for v in col_of(out, "value")]
    assert vals[:10] == [1, 1, 4, 8, 9, 27, 16, 64, 25, 125]
    assert vals[10:12] == [1291 ** 2, 1291 ** 3]
    assert vals[12:] == [2000000000 ** 2, 2000000000 ** 3]


def test_filter_even_keeps_negative_even_only(spark):
    df = numbers(spark, [10, 3, 5, 9, 20, 8, -4, -3, None])
    out = transforms.filter_rows(df, transforms.is_even(F.col("vc")))
    assert col_of(out, "vc") == [10, 20, 8, -4]


def test_key_by_parity_colocates(spark):
    df = numbers(spark, [10, 3, 5, 9, 20, 8, None])
    out = layout.key_by(df, layout.parity(F.col("vc")), "parity", partitions=4)
    placed = out.select("parity", F.spark_partition_id().alias("p")).distinct().collect()
    per_key = {}
    for r in placed:
        per_key.setdefault(r.parity, set()).add(r.p)
    assert all(len(ps) == 1 for ps in per_key.values())
    evens = sorted(r.vc for r in out.where("parity = 'even'").collect())
    assert evens == [8, 10, 20]


def test_keyed_process_label(spark):
    df = spark.createDataFrame([(1, "s1", 0, 5)], READING)
    row = transforms.keyed_process(df, "id", "vc").collect()[0]
    assert row.key_label == "key是：s1" and row.vc == 5


def parity_readings(spark):
    # levels 1..5 keyed by parity, in arrival order
    return spark.createDataFrame([(i, "odd" if i % 2 else "even", 0, i) for i in range(1, 6)], READING)


def test_rolling_sum_max_min(spark):
    df = parity_readings(spark)
    assert col_of(rolling.rolling_sum(df, "id", "vc", "s"), "s") == [1, 2, 4, 6, 9]
    assert col_of(rolling.rolling_max(df, "id", "vc", "m"), "m") == [1, 2, 3, 4, 5]
    assert col_of(rolling.rolling_min(df, "id", "vc", "m"), "m") == [1, 2, 1, 2, 1]


def test_rolling_sum_field_keeps_first_time(spark):
    df = spark.createDataFrame([(1, "a", 100, 50), (2, "a", 200, 30), (3, "b", 300, 10), (4, "b", 400, 30)],
                               READING)
    out = rolling.rolling_sum_field(df, "id", "vc", ["ts"]).orderBy("seq").collect()
    assert [(r.ts, r.vc) for r in out] == [(100, 50), (100, 80), (300, 10), (300, 40)]


def test_rolling_reduce_subtracts(spark):
    df = spark.createDataFrame([(1, "a", 7, 20), (2, "a", 8, 50), (3, "a", 9, 50), (4, "b", 5, 10),
                                (5, "b", 6, 30), (6, "b", 7, None)], READING)
    out = rolling.rolling_reduce_subtract(df, "id", "vc", ["ts"]).orderBy("seq").collect()
    assert [(r.ts, r.vc) for r in out] == [(7, 20), (7, -30), (7, -80), (5, 10), (5, -20)]


def test_min_by_and_max_by_break_ties_by_earliest(spark):
    df = spark.createDataFrame([(1, "a", 10, None), (2, "a", 11, 5), (3, "a", 12, 5), (4, "a", 13, 3),
                                (5, "a", 14, 9), (6, "a", 15, 9)], READING)
    lo = rolling.rolling_extreme_by(df, "id", "vc", ["seq", "ts"], "lo_", highest=False).orderBy("seq")
    hi = rolling.rolling_extreme_by(df, "id", "vc", ["seq", "ts"], "hi_", highest=True).orderBy("seq")
    assert [r.lo_seq for r in lo.collect()] == [None, 2, 2, 4, 4, 4]
    assert [r.hi_seq for r in hi.collect()] == [None, 2, 2, 2, 5, 5]


def test_keyed_final_is_last_running_row(spark):
    df = spark.createDataFrame([(1, "a", 0, 2147483647), (2, "a", 0, 2147483647), (3, "a", 0, None),
                                (4, "b", 0, None)], READING)
    out = {r.id: r for r in rolling.keyed_final(df, "id", "vc").collect()}
    assert out["a"].readings == 3 and out["a"].vc_sum == 4294967294
    assert out["b"].readings == 1 and out["b"].vc_sum is None and out["b"].vc_max is None


def test_union_keeps_duplicates_and_rejects_type_change(spark):
    a = spark.createDataFrame([("x", 1, 1)], "id string, ts long, vc int")
    b = spark.createDataFrame([("x", 1, 1)], "id string, ts long, vc int")
    assert union_all(a, b).count() == 2
    c = spark.createDataFrame([("x", 1, 1)], "id string, ts long, vc long")
    try:
        union_all(a, c)
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("type change was not rejected")


def test_connect_reads_each_side_back(spark):
    nums = spark.createDataFrame([(i,) for i in range(5)], "n long")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "w string")
    both = connect(nums, words, "left", "right")
    assert sorted(r.n for r in side_of(both, "left", ["n"]).collect()) == list(range(5))
    assert sorted(r.w for r in side_of(both, "right", ["w"]).collect()) == ["a", "b", "c"]
