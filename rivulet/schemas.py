"""Fixed schemas of the event logs. Nothing is inferred at read time.

Times are epoch numbers (BIGINT). ``seq`` is the arrival position stamped by the landing
system: unique in its table and growing with arrival; it orders every order-sensitive job.
"""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(("seq", LongType()), ("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()), ("ts", LongType()))

MARKETING_EVENTS = _schema(("seq", LongType()), ("user_id", LongType()), ("behavior", StringType()),
                           ("channel", StringType()), ("ts", LongType()))

AD_CLICKS = _schema(("seq", LongType()), ("user_id", LongType()), ("ad_id", LongType()),
                    ("province", StringType()), ("city", StringType()), ("ts", LongType()))

ORDER_EVENTS = _schema(("seq", LongType()), ("order_id", LongType()), ("event_type", StringType()),
                       ("tx_id", StringType()), ("ts", LongType()))

PAYMENT_RECEIPTS = _schema(("seq", LongType()), ("tx_id", StringType()), ("pay_channel", StringType()),
                           ("ts", LongType()))

WATER_READINGS = _schema(("seq", LongType()), ("id", StringType()), ("ts", LongType()),
                         ("vc", IntegerType()))

LEVEL_STORE = _schema(("id", StringType()), ("ts", LongType()), ("vc", IntegerType()))

RAW_LINES = _schema(("feed", StringType()), ("offset", LongType()), ("line", StringType()))

# A water-level reading without its arrival position, as callers hand it over.
SENSOR_RECORD = LEVEL_STORE

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "order_events": ORDER_EVENTS,
    "payment_receipts": PAYMENT_RECEIPTS,
    "water_readings": WATER_READINGS,
    "level_store": LEVEL_STORE,
    "raw_lines": RAW_LINES,
}
