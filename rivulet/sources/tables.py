"""Typed tables: Parquet reads with a fixed schema, and tables built from caller-held records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    The schema is given up front, so no file is opened for inference, and Catalyst can
    push filters and column pruning into the Parquet scan.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def from_records(spark: SparkSession, records: Iterable[Sequence], schema: StructType | str,
                 partitions: int | None = None) -> DataFrame:
    """One row per caller-held record, with a fixed schema; duplicates stay.

    Meant for lookup tables and literals held by the caller; the records travel with the
    job, so large inputs belong in files instead.
    """
    df = spark.createDataFrame(list(records), schema=schema)
    return df.repartition(partitions) if partitions else df


def from_elements(spark: SparkSession, *elements, column: str = "value") -> DataFrame:
    """One row per argument. A list or tuple argument stays one row, holding an array."""
    if not elements:
        raise ValueError("from_elements needs at least one element")
    return spark.range(1).select(F.explode(F.array(*[F.lit(e) for e in elements])).alias(column))
