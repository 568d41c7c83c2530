"""Properties: results do not depend on buckets or partitioning, and running rows end at the totals."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import reconcile, rolling
from rivulet.plans import clickstream, sensors
from tests.test_reconcile import frames, sequential

ARRIVALS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]),
                              st.sampled_from(["order", "receipt"])), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrivals=ARRIVALS, buckets=st.integers(min_value=1, max_value=9))
def test_consume_once_equals_sequential_model(spark, arrivals, buckets):
    seqs = [(i * 7 + 3, tx, side) for i, (tx, side) in enumerate(arrivals)]
    o, r = frames(spark, seqs)
    flags = reconcile.consume_once_flags(reconcile.arrivals(o, r), buckets=buckets).persist()
    got = sorted((m.tx_id, m.order_seq, m.receipt_seq) for m in reconcile.matches_from_flags(flags).collect())
    left = sorted((p.seq, p.tx_id, p.side) for p in reconcile.pending(flags).collect())
    flags.unpersist()
    assert (got, left) == sequential(seqs)


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    views = clickstream.page_view_rows(clickstream.behavior(spark, folder)).select("seq", "user_id")
    one = clickstream.running_distinct(views.coalesce(1), "user_id", "seq", "uv", buckets=3)
    many = clickstream.running_distinct(views.repartition(11), "user_id", "seq", "uv", buckets=7)
    assert sorted(one.collect()) == sorted(many.collect())


def test_last_running_row_is_the_final_aggregate(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    readings = sensors.readings(spark, folder)
    run = rolling.rolling_sum(readings, "id", "vc", "vc_sum")
    last = run.groupBy("id").agg(F.max_by("vc_sum", "seq").alias("vc_sum"))
    final = rolling.keyed_final(readings, "id", "vc").select("id", "vc_sum")
    assert sorted(last.collect()) == sorted(final.collect())
    counts = clickstream.ad_clicks_by_province(spark, folder).groupBy("province", "ad_id").agg(F.max("clicks").alias("n"))
    totals = clickstream.ad_click_totals(spark, folder).withColumnRenamed("clicks", "n")
    assert sorted(counts.collect(), key=repr) == sorted(totals.collect(), key=repr)
