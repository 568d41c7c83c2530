"""Database sink: batched inserts into a keyed table over JDBC.

Executors insert in batches (``batchsize`` rows per round trip), one connection per
partition. Inserts are plain: a key already in the table fails the batch, so a streaming
load stages each micro-batch and merges it (see :func:`merge_batch_sql`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None, batchsize: int = 1000) -> None:
    """Append ``df`` to ``table``; creates it with ``column_types`` when absent."""
    writer = df.write.mode("append").option("batchsize", str(batchsize))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_rows(spark, url: str, table: str, properties: dict | None = None,
              ranges: tuple[str, int, int, int] | None = None) -> DataFrame:
    """The current rows of ``table``.

    With ``ranges`` (a whole-number column, its usual lowest and highest value, a number of
    connections), each connection reads one range of the column; rows outside go to the ends.
    """
    column, low, high, connections = ranges or (None,) * 4
    return spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=high, numPartitions=connections,
                           properties=properties or {})


def merge_batch_sql(target: str, staging: str, keys: list[str], values: list[str]) -> str:
    """A standard ``MERGE`` from a staging table into the target by ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    cols = [*keys, *values]
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def execute_statement(spark, url: str, statement: str, properties: dict | None = None) -> None:
    """Run one DDL or DML statement on the database from the driver (table setup, merges)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def create_table_sql(table: str, columns: str, keys: list[str]) -> str:
    """``CREATE TABLE`` with a primary key; callers run it when the table is absent."""
    return f"CREATE TABLE {table} ({columns}, PRIMARY KEY ({', '.join(keys)}))"
