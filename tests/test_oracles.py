"""Every batch job equals its SQL statement run by DuckDB over the same tables.

Runs over the small scale and over the copy of the tables with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from rivulet.plans import clickstream, feeds, payments, sensors
from tests.helpers import diff, duck

CASES = {
    "map_project": (sensors.map_project, sensors.MAP_PROJECT_SQL),
    "flat_map": (sensors.flat_map, sensors.FLAT_MAP_SQL),
    "filter_predicate": (sensors.filter_predicate, sensors.FILTER_PREDICATE_SQL),
    "process_project": (sensors.process_project, sensors.PROCESS_PROJECT_SQL),
    "keyed_process": (sensors.keyed_process, sensors.KEYED_PROCESS_SQL),
    "key_by": (sensors.key_by, sensors.KEY_BY_SQL),
    "union_all": (sensors.union_levels, sensors.UNION_ALL_SQL),
    "rolling_sum": (sensors.rolling_sum, sensors.ROLLING_SUM_SQL),
    "rolling_max": (sensors.rolling_max, sensors.ROLLING_MAX_SQL),
    "rolling_min": (sensors.rolling_min, sensors.ROLLING_MIN_SQL),
    "rolling_sum_field": (sensors.rolling_sum_field, sensors.ROLLING_SUM_FIELD_SQL),
    "rolling_min_by": (sensors.rolling_min_by, sensors.ROLLING_MIN_BY_SQL),
    "rolling_max_by": (sensors.rolling_max_by, sensors.ROLLING_MAX_BY_SQL),
    "rolling_reduce": (sensors.rolling_reduce, sensors.ROLLING_REDUCE_SQL),
    "keyed_aggregate_final": (sensors.keyed_aggregate_final, sensors.KEYED_AGGREGATE_FINAL_SQL),
    "rows_to_database": (sensors.rows_to_database, sensors.ROWS_TO_DATABASE_SQL),
    "level_store_merge": (sensors.level_store_merge, sensors.LEVEL_STORE_MERGE_SQL),
    "udf_scalar": (sensors.udf_scalar, sensors.UDF_SCALAR_SQL),
    "filter_behavior": (clickstream.filter_behavior, clickstream.FILTER_BEHAVIOR_SQL),
    "filter_map": (clickstream.filter_map, clickstream.FILTER_MAP_SQL),
    "page_views": (clickstream.page_views, clickstream.PAGE_VIEWS_SQL),
    "page_views_running": (clickstream.page_views_running, clickstream.PAGE_VIEWS_RUNNING_SQL),
    "unique_visitors": (clickstream.unique_visitors, clickstream.UNIQUE_VISITORS_SQL),
    "totals": (clickstream.page_view_and_visitor_totals, clickstream.PAGE_VIEW_AND_VISITOR_TOTALS_SQL),
    "rebalance": (clickstream.rebalance, clickstream.REBALANCE_SQL),
    "rescale": (clickstream.rescale, clickstream.RESCALE_SQL),
    "channel_behavior_counts": (clickstream.channel_behavior_counts, clickstream.CHANNEL_BEHAVIOR_COUNTS_SQL),
    "ad_clicks_by_province": (clickstream.ad_clicks_by_province, clickstream.AD_CLICKS_BY_PROVINCE_SQL),
    "shuffle_random": (clickstream.shuffle_random, clickstream.SHUFFLE_RANDOM_SQL),
    "reconcile_orders": (payments.reconcile_orders, payments.RECONCILE_ORDERS_SQL),
    "reconcile_consume_once": (payments.reconcile_consume_once, payments.RECONCILE_CONSUME_ONCE_SQL),
    "reconcile_pending": (payments.reconcile_pending, payments.RECONCILE_PENDING_SQL),
    "reconcile_time_bounded": (payments.reconcile_time_bounded, payments.RECONCILE_TIME_BOUNDED_SQL),
    "connect_streams": (payments.connect_streams, payments.CONNECT_STREAMS_SQL),
    "udf_co_process": (payments.udf_co_process, payments.UDF_CO_PROCESS_SQL),
    "sink_custom": (payments.sink_custom, payments.SINK_CUSTOM_SQL),
    "ingest_sensor": (feeds.ingest_sensor, feeds.INGEST_SENSOR_SQL),
    "ingest_user_behavior": (feeds.ingest_user_behavior, feeds.INGEST_USER_BEHAVIOR_SQL),
    "ingest_ad_click": (feeds.ingest_ad_click, feeds.INGEST_AD_CLICK_SQL),
    "ingest_order": (feeds.ingest_order, feeds.INGEST_ORDER_SQL),
    "ingest_receipt": (feeds.ingest_receipt, feeds.INGEST_RECEIPT_SQL),
    "page_view_report": (feeds.page_view_report, feeds.PAGE_VIEW_REPORT_SQL),
    "page_view_counter_report": (feeds.page_view_counter_report, feeds.PAGE_VIEW_COUNTER_REPORT_SQL),
    "unique_visitor_report": (feeds.unique_visitor_report, feeds.UNIQUE_VISITOR_REPORT_SQL),
    "ad_click_report": (feeds.ad_click_report, feeds.AD_CLICK_REPORT_SQL),
    "udtf_expand": (feeds.udtf_expand, feeds.UDTF_EXPAND_SQL),
    "text_lines": (feeds.text_lines, feeds.TEXT_LINES_SQL),
    "order_receipt_report": (feeds.order_receipt_report, feeds.ORDER_RECEIPT_REPORT_SQL),
    "raw_feed_counts": (feeds.raw_feed_counts, feeds.RAW_FEED_COUNTS_SQL),
    "export_json_records": (sensors.export_json_records, sensors.EXPORT_JSON_RECORDS_SQL),
    "export_json_arrays": (sensors.export_json_arrays, sensors.EXPORT_JSON_ARRAYS_SQL),
    "topic_messages": (sensors.readings_to_topic_messages, sensors.TOPIC_MESSAGES_SQL),
    "kafka_messages": (sensors.kafka_messages, sensors.KAFKA_MESSAGES_SQL),
    "latest_to_kv_hash": (sensors.latest_to_kv_hash, sensors.LATEST_TO_KV_HASH_SQL),
    "latest_to_index_docs": (sensors.latest_to_index_docs, sensors.LATEST_TO_INDEX_DOCS_SQL),
    "export_match_messages": (payments.export_match_messages, payments.EXPORT_MATCH_MESSAGES_SQL),
    "ad_click_totals": (clickstream.ad_click_totals, clickstream.AD_CLICK_TOTALS_SQL),
    "channel_totals": (clickstream.channel_event_totals, clickstream.CHANNEL_TOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    problem = diff(fn(spark, folder), duck(folder), sql)
    assert problem is None, problem
