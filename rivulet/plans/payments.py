"""Order-to-payment reconciliation jobs over ``order_events`` and ``payment_receipts``.

Only rows with a non-null, non-empty ``tx_id`` take part in matching; ids are compared
exactly. ``seq`` values of the two tables come from one clock, so together they give the
arrival order of both inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rivulet.operators import reconcile
from rivulet.operators.combine import connect
from rivulet.operators.udfs import co_process
from rivulet.session import work_path
from rivulet.sinks.custom import FolderWriter, write_with
from rivulet.sinks.text import write_lines
from rivulet.sources.tables import read_table

# Success message of a reconciled payment; fields are filled in by name.
MATCH_MESSAGE = "order {order_id} reconciled: payment {tx_id} matches its receipt"


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_receipts")


_SIDES = """
o AS (SELECT * FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT * FROM payment_receipts WHERE tx_id IS NOT NULL AND tx_id <> '')
"""


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment/receipt pair sharing a transaction id, whichever arrived first."""
    return reconcile.match_all(orders(spark, folder), receipts(spark, folder))


RECONCILE_ORDERS_SQL = f"""
WITH {_SIDES}
SELECT o.tx_id, o.seq AS order_seq, r.seq AS receipt_seq, o.order_id, o.ts AS order_ts,
       r.pay_channel, r.ts AS receipt_ts
FROM o JOIN r ON o.tx_id = r.tx_id
"""


def reconcile_time_bounded(spark: SparkSession, folder: str, bound: int = 900) -> DataFrame:
    """Pairs sharing a transaction id whose times differ by at most ``bound`` seconds."""
    return reconcile.match_within(orders(spark, folder), receipts(spark, folder), bound)


RECONCILE_TIME_BOUNDED_SQL = f"""
WITH {_SIDES}
SELECT o.tx_id, o.seq AS order_seq, r.seq AS receipt_seq, o.order_id, o.ts AS order_ts,
       r.pay_channel, r.ts AS receipt_ts
FROM o JOIN r ON o.tx_id = r.tx_id AND abs(r.ts - o.ts) <= 900
"""


def consume_once_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables' arrivals, each marked matched or not under consume-once, with its partner."""
    events = reconcile.arrivals(orders(spark, folder), receipts(spark, folder))
    return reconcile.consume_once_flags(events)


def reconcile_consume_once(spark: SparkSession, folder: str) -> DataFrame:
    """Matches where each payment and each receipt is used at most once, in arrival order."""
    return reconcile.matches_from_flags(consume_once_flags(spark, folder))


# The same rule in SQL: rows of one id in arrival order; an anchor is a first row or a
# row repeating the previous side; a row matches when its distance to the latest anchor
# is odd, and its partner is the previous row.
_CONSUME_ONCE_CTE = f"""
WITH {_SIDES},
u AS (
  SELECT tx_id, seq, 'order' AS side, ts, order_id, CAST(NULL AS VARCHAR) AS pay_channel FROM o
  UNION ALL
  SELECT tx_id, seq, 'receipt' AS side, ts, CAST(NULL AS BIGINT) AS order_id, pay_channel FROM r),
s1 AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS p_side, lag(seq) OVER w AS p_seq,
         lag(ts) OVER w AS p_ts, lag(order_id) OVER w AS p_order_id, lag(pay_channel) OVER w AS p_pay_channel,
         count(*) OVER (PARTITION BY tx_id) AS n
  FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq)),
s2 AS (
  SELECT *, max(CASE WHEN p_side IS NULL OR p_side = side THEN rn END)
              OVER (PARTITION BY tx_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
  FROM s1),
flags AS (SELECT *, (rn - anchor) % 2 = 1 AS matched FROM s2)
"""

RECONCILE_CONSUME_ONCE_SQL = _CONSUME_ONCE_CTE + """
SELECT tx_id,
       CASE WHEN side = 'receipt' THEN p_seq ELSE seq END AS order_seq,
       CASE WHEN side = 'receipt' THEN seq ELSE p_seq END AS receipt_seq,
       CASE WHEN side = 'receipt' THEN p_order_id ELSE order_id END AS order_id,
       CASE WHEN side = 'receipt' THEN p_ts ELSE ts END AS order_ts,
       CASE WHEN side = 'receipt' THEN pay_channel ELSE p_pay_channel END AS pay_channel,
       CASE WHEN side = 'receipt' THEN ts ELSE p_ts END AS receipt_ts
FROM flags WHERE matched
"""


def reconcile_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts still waiting for a partner after all input, at most one per id."""
    left = reconcile.pending(consume_once_flags(spark, folder))
    return left.select("side", "seq", "tx_id", "ts", "order_id", "pay_channel")


RECONCILE_PENDING_SQL = _CONSUME_ONCE_CTE + """
SELECT side, seq, tx_id, ts, order_id, pay_channel FROM flags WHERE rn = n AND NOT matched
"""


def match_message(order_id: Column, tx_id: Column, template: str = MATCH_MESSAGE) -> Column:
    """The success text for one match, from a template naming ``order_id`` and ``tx_id``."""
    fmt = template.replace("%", "%%").replace("{order_id}", "%1$s").replace("{tx_id}", "%2$s")
    return F.format_string(fmt, F.coalesce(order_id.cast("string"), F.lit("null")),
                           F.coalesce(tx_id, F.lit("null")))


def export_match_messages(spark: SparkSession, folder: str, template: str = MATCH_MESSAGE) -> DataFrame:
    """One success message per consume-once match, the same whichever side came last."""
    matches = reconcile_consume_once(spark, folder)
    return matches.select("order_seq", "tx_id", "order_id",
                          match_message(F.col("order_id"), F.col("tx_id"), template).alias("message"))


EXPORT_MATCH_MESSAGES_SQL = _CONSUME_ONCE_CTE + """,
m AS (
  SELECT tx_id, CASE WHEN side = 'receipt' THEN p_seq ELSE seq END AS order_seq,
         CASE WHEN side = 'receipt' THEN p_order_id ELSE order_id END AS order_id
  FROM flags WHERE matched)
SELECT order_seq, tx_id, order_id,
       'order ' || coalesce(CAST(order_id AS VARCHAR), 'null') || ' reconciled: payment ' || tx_id
       || ' matches its receipt' AS message
FROM m
"""


def connect_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and receipts as one tagged table; filtering on ``side`` gives each back unchanged."""
    cols = ["seq", "order_id", "event_type", "tx_id", "pay_channel", "ts"]
    return connect(orders(spark, folder), receipts(spark, folder), "order", "receipt", cols)


CONNECT_STREAMS_SQL = """
SELECT 'order' AS side, seq, order_id, event_type, tx_id, CAST(NULL AS VARCHAR) AS pay_channel, ts
FROM order_events
UNION ALL
SELECT 'receipt' AS side, seq, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), tx_id, pay_channel, ts
FROM payment_receipts
"""


# ---------------------------------------------------------------- user logic over both inputs

CO_COUNT_SCHEMA = StructType([
    StructField("tx_id", StringType()),
    StructField("orders", LongType()),
    StructField("receipts", LongType()),
    StructField("first_order_seq", LongType()),
    StructField("first_receipt_seq", LongType()),
])


def count_order(state: tuple | None, row) -> tuple[tuple, list]:
    """Count an order row; the state holds each side's count and first arrival."""
    orders, receipts, first_order, first_receipt = state or (0, 0, None, None)
    return (orders + 1, receipts, row.seq if first_order is None else first_order, first_receipt), []


def count_receipt(state: tuple | None, row) -> tuple[tuple, list]:
    """Count a receipt row."""
    orders, receipts, first_order, first_receipt = state or (0, 0, None, None)
    return (orders, receipts + 1, first_order, row.seq if first_receipt is None else first_receipt), []


def udf_co_process(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction id, counts and first arrivals of payments and receipts, via user logic."""
    sides = {"order": orders(spark, folder), "receipt": receipts(spark, folder)}
    return co_process({side: reconcile.with_id(df).select("tx_id", "seq") for side, df in sides.items()}, "tx_id", "seq",
                      {"order": count_order, "receipt": count_receipt}, CO_COUNT_SCHEMA,
                      finish=lambda tx_id, state: [(tx_id, *state)])


UDF_CO_PROCESS_SQL = f"""
WITH {_SIDES},
oc AS (SELECT tx_id, count(*) AS n, min(seq) AS s FROM o GROUP BY tx_id),
rc AS (SELECT tx_id, count(*) AS n, min(seq) AS s FROM r GROUP BY tx_id)
SELECT coalesce(oc.tx_id, rc.tx_id) AS tx_id, coalesce(oc.n, 0) AS orders, coalesce(rc.n, 0) AS receipts,
       oc.s AS first_order_seq, rc.s AS first_receipt_seq
FROM oc FULL OUTER JOIN rc ON oc.tx_id = rc.tx_id
"""


# ---------------------------------------------------------------- custom writer

ORDER_COLUMNS = ["seq", "order_id", "event_type", "tx_id", "ts"]


def write_orders_with(spark: SparkSession, folder: str, writer_factory) -> None:
    """Send every order event through a caller-supplied writer."""
    write_with(orders(spark, folder).select(*ORDER_COLUMNS), writer_factory)


def sink_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Write all order events through a folder writer in shared storage, then read back what
    the destination received."""
    destination = work_path(spark, "sink_custom")
    write_orders_with(spark, folder, lambda: FolderWriter(destination))
    schema = read_table(spark, folder, "order_events").select(*ORDER_COLUMNS).schema
    return spark.read.schema(schema).json(destination)


SINK_CUSTOM_SQL = "SELECT seq, order_id, event_type, tx_id, ts FROM order_events"


def write_match_messages(spark: SparkSession, folder: str, out: str, template: str = MATCH_MESSAGE) -> None:
    """Write one success message line per consume-once match to the text folder ``out``."""
    write_lines(export_match_messages(spark, folder, template), "message", out)


# ---------------------------------------------------------------- running counts over both inputs

RUNNING_COUNT_STATE = StructType([StructField("orders", LongType()), StructField("receipts", LongType())])
RUNNING_COUNT_SCHEMA = StructType([StructField("side", StringType()), StructField("seq", LongType()), StructField("tx_id", StringType()),
                                   *RUNNING_COUNT_STATE.fields])


def _running_count(state: tuple, row) -> tuple[tuple, list]:
    return state, [(row.side, row.seq, row.tx_id, *state)]


def count_on_order(state: tuple | None, row) -> tuple[tuple, list]:
    """One more order of this transaction; emits the counts of both sides."""
    orders, receipts = state or (0, 0)
    return _running_count((orders + 1, receipts), row)


def count_on_receipt(state: tuple | None, row) -> tuple[tuple, list]:
    """One more receipt of this transaction; emits the counts of both sides."""
    orders, receipts = state or (0, 0)
    return _running_count((orders, receipts + 1), row)


RUNNING_COUNT_SQL = f"""
WITH {_SIDES},
u AS (SELECT 'order' AS side, seq, tx_id FROM o UNION ALL SELECT 'receipt' AS side, seq, tx_id FROM r)
SELECT side, seq, tx_id, count(*) FILTER (side = 'order') OVER w AS orders, count(*) FILTER (side = 'receipt') OVER w AS receipts
FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq, side ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
