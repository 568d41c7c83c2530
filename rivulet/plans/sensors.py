"""Water-level sensor jobs over ``water_readings`` (and ``level_store``).

Each job takes ``(spark, folder)``, reads the named tables from ``folder`` and returns a
DataFrame. ``*_SQL`` constants state the same result in plain SQL over the tables; the
tests run them with DuckDB as an independent check.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rivulet.functions.json import json_object
from rivulet.operators import layout, rolling, transforms, udfs, upsert
from rivulet.operators.combine import union_all
from rivulet.operators.scan import Running, running
from rivulet.session import work_path
from rivulet.sinks.jdbc import create_table_sql, execute_statement, insert_rows, read_rows
from rivulet.sinks.stored import StoredTable
from rivulet.sinks.stores import append_to_topic, index_documents, write_hash
from rivulet.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "water_readings")


# ---------------------------------------------------------------- row transforms

def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Square every level as a 64-bit integer: 46,341 squared stays positive."""
    return transforms.map_project(readings(spark, folder), "vc", "vc_sq")


MAP_PROJECT_SQL = "SELECT seq, CAST(vc AS BIGINT) * CAST(vc AS BIGINT) AS vc_sq FROM water_readings"


def flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per reading: the exact square (pos 0), then the exact cube (pos 1)."""
    df = readings(spark, folder)
    out = transforms.flat_map(df, transforms.powers(F.col("vc"), (2, 3)))
    return out.select("seq", F.col("pos").cast("int").alias("pos"), "value")


FLAT_MAP_SQL = """
SELECT seq, 0 AS pos, CAST(CAST(vc AS HUGEINT) * vc AS DECIMAL(38,0)) AS value FROM water_readings
UNION ALL
SELECT seq, 1 AS pos, CAST(CAST(vc AS HUGEINT) * vc * vc AS DECIMAL(38,0)) AS value FROM water_readings
"""


def filter_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an even level; negative odd levels are dropped, nulls never kept."""
    df = readings(spark, folder)
    return transforms.filter_rows(df, transforms.is_even(F.col("vc"))).select("seq", "id", "ts", "vc")


FILTER_PREDICATE_SQL = "SELECT seq, id, ts, vc FROM water_readings WHERE vc % 2 = 0"


def process_project(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed per-record step: each reading's sensor id and level."""
    return transforms.process_project(readings(spark, folder), ["seq", "id", "vc"])


PROCESS_PROJECT_SQL = "SELECT seq, id, vc FROM water_readings"


def keyed_process(spark: SparkSession, folder: str, prefix: str = transforms.KEY_LABEL_PREFIX) -> DataFrame:
    """Per-record step that sees its key: the prefixed sensor id and the level."""
    return transforms.keyed_process(readings(spark, folder), "id", "vc", prefix)


KEYED_PROCESS_SQL = "SELECT seq, 'key是：' || id AS key_label, vc FROM water_readings"


def key_by(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Label each reading even or odd by level, and co-locate equal labels in one partition."""
    df = readings(spark, folder)
    return layout.key_by(df, layout.parity(F.col("vc")), "parity", partitions)


KEY_BY_SQL = """
SELECT seq, id, ts, vc,
       CASE WHEN vc IS NULL THEN NULL WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM water_readings
"""


# ---------------------------------------------------------------- rolling aggregates

def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running 64-bit sum of levels per sensor, one row per reading."""
    out = rolling.rolling_sum(readings(spark, folder), "id", "vc", "vc_sum")
    return out.select("seq", "id", "vc_sum")


_RUNNING = "OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_SUM_SQL = f"SELECT seq, id, CAST(sum(vc) {_RUNNING} AS BIGINT) AS vc_sum FROM water_readings"


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum level per sensor."""
    return rolling.rolling_max(readings(spark, folder), "id", "vc", "vc_max").select("seq", "id", "vc_max")


LEVELS_SO_FAR_SQL = f"""
SELECT seq, id, CAST(sum(vc) {_RUNNING} AS BIGINT) AS vc_sum, min(vc) {_RUNNING} AS vc_min, max(vc) {_RUNNING} AS vc_max
FROM water_readings
"""

ROLLING_MAX_SQL = f"SELECT seq, id, max(vc) {_RUNNING} AS vc_max FROM water_readings"


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum level per sensor."""
    return rolling.rolling_min(readings(spark, folder), "id", "vc", "vc_min").select("seq", "id", "vc_min")


ROLLING_MIN_SQL = f"SELECT seq, id, min(vc) {_RUNNING} AS vc_min FROM water_readings"


def rolling_sum_field(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of the level; ``ts`` stays that of the sensor's first reading."""
    out = rolling.rolling_sum_field(readings(spark, folder), "id", "vc", ["ts"])
    return out.select("seq", "id", "ts", "vc")


ROLLING_SUM_FIELD_SQL = f"""
SELECT seq, id, first(ts) {_RUNNING} AS ts, CAST(sum(vc) {_RUNNING} AS BIGINT) AS vc
FROM water_readings
"""


def rolling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the whole reading with the lowest level so far; the earliest wins ties."""
    out = rolling.rolling_extreme_by(readings(spark, folder), "id", "vc", ["seq", "ts", "vc"], "min_",
                                     highest=False)
    return out.select("seq", "id", "min_seq", "min_ts", "min_vc")


_BEST_SQL = """
SELECT seq, id, b.s AS {p}_seq, b.t AS {p}_ts, b.v AS {p}_vc FROM (
  SELECT seq, id, {agg}(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 'o': {o}, 's': seq, 't': ts}} END)
         OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM water_readings)
"""

ROLLING_MIN_BY_SQL = _BEST_SQL.format(p="min", agg="min", o="seq")


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the whole reading with the highest level so far; the earliest wins ties."""
    out = rolling.rolling_extreme_by(readings(spark, folder), "id", "vc", ["seq", "ts", "vc"], "max_",
                                     highest=True)
    return out.select("seq", "id", "max_seq", "max_ts", "max_vc")


ROLLING_MAX_BY_SQL = _BEST_SQL.format(p="max", agg="max", o="-seq")


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Fold per sensor seeded by its first reading: keep first id and ts, subtract later levels."""
    out = rolling.rolling_reduce_subtract(readings(spark, folder), "id", "vc", ["ts"])
    return out.select("seq", "id", "ts", "vc")


ROLLING_REDUCE_SQL = f"""
SELECT seq, id, first(ts) {_RUNNING} AS ts,
       CAST(2 * first(vc) {_RUNNING} - sum(vc) {_RUNNING} AS BIGINT) AS vc
FROM water_readings WHERE vc IS NOT NULL
"""


def keyed_aggregate_final(spark: SparkSession, folder: str) -> DataFrame:
    """Final count, sum, minimum and maximum of level per sensor."""
    return rolling.keyed_final(readings(spark, folder), "id", "vc")


KEYED_AGGREGATE_FINAL_SQL = """
SELECT id, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min, max(vc) AS vc_max
FROM water_readings GROUP BY id
"""


# ---------------------------------------------------------------- combining inputs

def union_levels(spark: SparkSession, folder: str) -> DataFrame:
    """New readings and stored levels as one table of ``(id, ts, vc)``, duplicates kept."""
    new = readings(spark, folder).select("id", "ts", "vc")
    stored = read_table(spark, folder, "level_store").select("id", "ts", "vc")
    return union_all(new, stored)


UNION_ALL_SQL = """
SELECT id, ts, vc FROM water_readings UNION ALL SELECT id, ts, vc FROM level_store
"""


# ---------------------------------------------------------------- JSON exports

def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as one compact JSON object, null fields left out."""
    return readings(spark, folder).select("seq", json_object().alias("json"))


def chunked_json(df: DataFrame, keys: list[str], chunk: int, fields=("id", "ts", "vc")) -> DataFrame:
    """Cut each key's rows, in ``seq`` order, into chunks of ``chunk`` rows and render each as a
    JSON array.

    Chunk numbers come from a running count, computed with the two-level scan. Each
    ``collect_list`` then holds at most ``chunk`` rows, however large a key is.
    """
    numbered = running(df, keys, "seq", [Running("_rn", "count")])
    numbered = numbered.withColumn("chunk_no", F.floor((F.col("_rn") - 1) / chunk).cast("bigint"))
    item = F.struct(F.col("seq").alias("_seq"), F.struct(*[F.col(f) for f in fields]).alias("_rec"))
    grouped = numbered.groupBy(*keys, "chunk_no").agg(F.collect_list(item).alias("_items"))
    ordered = F.transform(F.array_sort("_items"), lambda x: x["_rec"])
    return grouped.select(*keys, "chunk_no", F.size("_items").cast("int").alias("n"),
                          F.to_json(ordered).alias("json"))


def export_json_arrays(spark: SparkSession, folder: str, chunk: int = 100) -> DataFrame:
    """Each sensor's readings in arrival order as JSON arrays of at most ``chunk`` readings."""
    return chunked_json(readings(spark, folder), ["id"], chunk)


def readings_to_topic_messages(spark: SparkSession, folder: str, chunk: int = 1000) -> DataFrame:
    """All readings in arrival order as JSON-array messages of at most ``chunk`` readings."""
    out = chunked_json(readings(spark, folder), [], chunk)
    return out.select("chunk_no", "n", F.col("json").alias("value"))


def kafka_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One keyless JSON message per reading, ready for a topic."""
    return readings(spark, folder).select("seq", F.lit(None).cast("string").alias("key"),
                                          json_object().alias("value"))


def latest_json(df: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the compact JSON of its reading with the greatest ``seq``.

    A hash aggregation over fixed-width columns with map-side partial results, so a hot
    sensor costs one partial row per task; only the rows that stay are rendered.
    """
    latest = df.groupBy(key).agg(F.max_by("ts", "seq").alias("ts"), F.max_by("vc", "seq").alias("vc"))
    return latest.select(key, json_object().alias("json"))


# A reading as compact JSON in SQL: keys id, ts, vc in that order, null fields left out.
_READING_JSON = """'{' || concat_ws(',',
      CASE WHEN id IS NOT NULL THEN '"id":' || to_json(id) END,
      CASE WHEN ts IS NOT NULL THEN '"ts":' || CAST(ts AS VARCHAR) END,
      CASE WHEN vc IS NOT NULL THEN '"vc":' || CAST(vc AS VARCHAR) END) || '}'"""

LATEST_JSON_SQL = f"""
SELECT id AS field, arg_max(j, seq) AS value FROM (SELECT id, seq, {_READING_JSON} AS j FROM water_readings)
GROUP BY id
"""

LATEST_TO_KV_HASH_SQL = f"SELECT 'sensor' AS hash_key, field, value FROM ({LATEST_JSON_SQL})"

LATEST_TO_INDEX_DOCS_SQL = f"""
SELECT 'sensor' AS "index", '_doc' AS doc_type, field AS doc_id, value AS source FROM ({LATEST_JSON_SQL})
"""

EXPORT_JSON_RECORDS_SQL = f"SELECT seq, {_READING_JSON} AS json FROM water_readings"

KAFKA_MESSAGES_SQL = f"SELECT seq, CAST(NULL AS VARCHAR) AS key, {_READING_JSON} AS value FROM water_readings"

EXPORT_JSON_ARRAYS_SQL = f"""
SELECT id, chunk_no, CAST(count(*) AS INTEGER) AS n, '[' || string_agg(j, ',' ORDER BY seq) || ']' AS json
FROM (SELECT id, seq, {_READING_JSON} AS j,
             CAST((row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 100 AS BIGINT) AS chunk_no
      FROM water_readings)
GROUP BY id, chunk_no
"""

TOPIC_MESSAGES_SQL = f"""
SELECT chunk_no, CAST(count(*) AS INTEGER) AS n, '[' || string_agg(j, ',' ORDER BY seq) || ']' AS value
FROM (SELECT seq, {_READING_JSON} AS j,
             CAST((row_number() OVER (ORDER BY seq) - 1) // 1000 AS BIGINT) AS chunk_no
      FROM water_readings)
GROUP BY chunk_no
"""


def latest_to_kv_hash(spark: SparkSession, folder: str, hash_key: str = "sensor") -> DataFrame:
    """Hash fields to set: one per sensor id, holding its latest reading as JSON."""
    latest = latest_json(readings(spark, folder))
    return latest.select(F.lit(hash_key).alias("hash_key"), F.col("id").alias("field"),
                         F.col("json").alias("value"))


def latest_to_index_docs(spark: SparkSession, folder: str, index: str = "sensor") -> DataFrame:
    """Documents to index: one per sensor id, holding its latest reading as JSON."""
    latest = latest_json(readings(spark, folder))
    return latest.select(F.lit(index).alias("index"), F.lit("_doc").alias("doc_type"),
                         F.col("id").alias("doc_id"), F.col("json").alias("source"))


# ---------------------------------------------------------------- database rows and merges

MAX_ID_LENGTH = 20
STORE_KEYS = ["id", "ts"]


def store_reason() -> Column:
    """Why a reading cannot be stored in the sensor table; null when it can."""
    return upsert.store_reject_reason(STORE_KEYS, ["vc"], {"id": MAX_ID_LENGTH})


def rows_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an insert-only ``sensor`` table holds after loading every reading into it empty.

    A reading is insertable when id, ts and vc are present and id fits ``VARCHAR(20)``.
    Among insertable readings with one ``(id, ts)``, the earliest arrival is inserted and
    the rest are key conflicts.
    """
    df = readings(spark, folder)
    ok = df.where(store_reason().isNull())
    return upsert.first_per_key(ok, STORE_KEYS, "seq", ["vc"])


ROWS_TO_DATABASE_SQL = """
SELECT id, ts, arg_min(vc, seq) AS vc FROM water_readings
WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND length(id) <= 20
GROUP BY id, ts
"""


def database_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the database load refuses, with the reason: invalid rows and key conflicts."""
    df = readings(spark, folder).withColumn("reason", store_reason())
    invalid = df.where(F.col("reason").isNotNull())
    conflicts = upsert.key_conflicts(df.where(F.col("reason").isNull()), STORE_KEYS, "seq")
    conflicts = conflicts.withColumn("reason", F.lit("duplicate key (id, ts)"))
    return invalid.unionByName(conflicts)


LEVEL_STORE = StructType([StructField("id", StringType()), StructField("ts", LongType()), StructField("vc", IntegerType()),
                          StructField("seq", LongType())])
DAY_MS = 86_400_000


def level_store(spark: SparkSession, path: str, start: DataFrame | None = None) -> StoredTable:
    """The sensor table kept in ``path``, in one part per day of readings. A new table takes the contents of ``start``."""
    table = StoredTable(spark, path, LEVEL_STORE, STORE_KEYS, "seq", F.expr(f"ts div {DAY_MS}"))
    if start is not None and not table.versions():
        table.merge(start.select(*STORE_KEYS, "vc", F.lit(None).cast("bigint").alias("seq")))
    return table


def level_store_merge(spark: SparkSession, folder: str, path: str | None = None, rejects: str | None = None) -> DataFrame:
    """The stored sensor table after upserting every valid reading by ``(id, ts)``.

    The table is kept in ``path``, and begins with the rows of ``level_store``. Refused readings are written with
    their reasons to the new folder ``rejects``. Both default to fresh folders in shared storage.
    """
    table = level_store(spark, path or work_path(spark, "level_store"), read_table(spark, folder, "level_store"))
    level_store_rejects(spark, folder).write.parquet(rejects or work_path(spark, "level_store_rejects"))
    table.merge(readings(spark, folder).where(store_reason().isNull()))
    return table.read().select(*STORE_KEYS, "vc")


LEVEL_STORE_MERGE_SQL = """
WITH latest AS (
  SELECT id, ts, arg_max(vc, seq) AS vc FROM water_readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND length(id) <= 20
  GROUP BY id, ts)
SELECT id, ts, vc FROM latest
UNION ALL
SELECT s.id, s.ts, s.vc FROM level_store s ANTI JOIN latest l ON s.id = l.id AND s.ts = l.ts
"""


def level_store_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the merge refuses, with the reason."""
    df = readings(spark, folder).withColumn("reason", store_reason())
    return df.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- user functions

def square_series(s: pd.Series) -> pd.Series:
    """Check function for the scalar user function: the 64-bit square, null for null."""
    wide = s.astype("Int64")
    return wide * wide


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """A user-defined vectorised scalar function over every reading; here the squared level."""
    return udfs.apply_scalar(readings(spark, folder), square_series, "vc", "result", "bigint")


UDF_SCALAR_SQL = "SELECT seq, CAST(vc AS BIGINT) * CAST(vc AS BIGINT) AS result FROM water_readings"

HASH_BASE = 31
HASH_MODULUS = 1_000_000_007

FOLD_STATE = StructType([StructField("n", LongType()), StructField("fold", LongType())])


def hash_zero() -> tuple:
    """Empty state of the polynomial hash: no readings, accumulator zero."""
    return (0, 0)


def hash_step(state: tuple, value) -> tuple:
    """Polynomial hash step: ``acc * 31 + v`` modulo a prime, non-negative."""
    n, acc = state
    return (n + 1, (acc * HASH_BASE + int(value)) % HASH_MODULUS)


def hash_merge(a: tuple, b: tuple) -> tuple:
    """Hash of segment ``a`` followed by segment ``b``: shift ``a`` by ``b``'s length."""
    return (a[0] + b[0], (a[1] * pow(HASH_BASE, b[0], HASH_MODULUS) + b[1]) % HASH_MODULUS)


def udaf_ordered_fold(spark: SparkSession, folder: str) -> DataFrame:
    """A user-defined, order-sensitive fold per sensor; here a polynomial hash of its levels."""
    df = readings(spark, folder).where(F.col("vc").isNotNull())
    return udfs.ordered_fold(df, ["id"], "seq", "vc", hash_zero, hash_step, FOLD_STATE, merge=hash_merge)


# ---------------------------------------------------------------- delivering to external stores

SENSOR_TABLE_COLUMNS = "id VARCHAR(20) NOT NULL, ts BIGINT NOT NULL, vc INT NOT NULL"


def send_readings_to_topic(spark: SparkSession, folder: str, servers: str, topic: str = "topic_sensor",
                           chunk: int = 1000) -> DataFrame:
    """Append all readings to a topic as keyless JSON-array messages; returns the messages.

    Delivery is at least once: a retried task resends whole messages, never parts.
    """
    messages = readings_to_topic_messages(spark, folder, chunk)
    append_to_topic(messages.select(F.lit(None).cast("string").alias("key"), "value"), servers, topic)
    return messages


def send_latest_to_hash(spark: SparkSession, folder: str, client_factory, hash_key: str = "sensor") -> DataFrame:
    """Set one field per sensor in hash ``hash_key`` to its latest reading; returns the fields.

    Each field is written once per run with the same value, so reruns leave the same hash.
    """
    fields = latest_to_kv_hash(spark, folder, hash_key)
    write_hash(fields, client_factory)
    return fields


def index_latest(spark: SparkSession, folder: str, client_factory, index: str = "sensor") -> DataFrame:
    """Index each sensor's latest reading as a whole document; returns the documents."""
    docs = latest_to_index_docs(spark, folder, index)
    index_documents(docs, client_factory)
    return docs


def insert_new_readings(spark: SparkSession, folder: str, stored: DataFrame, insert: Callable[[DataFrame], None]) -> DataFrame:
    """``insert`` the readings whose key isn't among ``stored`` (``id``, ``ts``); returns the refused ones with reasons.

    Which keys were stored is written down before anything is inserted, so a first run doesn't
    report its own rows. Each refused reading is reported once: as invalid, as a later
    reading with the same key, or as one whose key was stored before.
    """
    valid = readings(spark, folder).where(store_reason().isNull())
    first = upsert.first_per_key(valid, STORE_KEYS, "seq", ["seq", "vc"])
    known = stored.select(*STORE_KEYS).distinct().withColumn("known", F.lit(True))
    path = work_path(spark, "sensor_load")
    first.join(known, STORE_KEYS, "left").write.parquet(path)
    checked = spark.read.parquet(path)
    insert(checked.where("known IS NULL").select(*STORE_KEYS, "vc"))
    already = checked.where("known").select("seq", *STORE_KEYS, "vc", F.lit("key already stored").alias("reason"))
    return database_rejects(spark, folder).select(*already.columns).unionByName(already)


def load_sensor_table(spark: SparkSession, folder: str, url: str, table: str = "sensor",
                      properties: dict | None = None, create: bool = True, connections: int = 16) -> DataFrame:
    """Insert readings into the keyed ``sensor`` table; returns the refused readings with reasons.

    The table is created with its primary key when ``create`` is set and it is absent. Its keys are
    read over several ``connections``, each a range of ``ts``. A second run over the same input
    adds no row and reports every reading once.
    """
    if create:
        try:
            read_rows(spark, url, table, properties).limit(0).collect()
        except Exception:
            execute_statement(spark, url, create_table_sql(table, SENSOR_TABLE_COLUMNS, STORE_KEYS), properties)
    low, high = readings(spark, folder).agg(F.min("ts"), F.max("ts")).first()
    ranges = None if low is None or low == high else ("ts", low, high, connections)
    current = read_rows(spark, url, table, properties, ranges)
    # Databases may report column names in upper case.
    names = {c.lower(): c for c in current.columns}
    stored = current.select(*[F.col(names[k]).alias(k) for k in STORE_KEYS])
    return insert_new_readings(spark, folder, stored, lambda rows: insert_rows(rows, url, table, properties))
