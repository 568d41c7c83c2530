"""Text inputs: files read line by line, and folders of text files followed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` (split on line feeds only), optionally with the file name.

    Splitting on line feeds alone keeps a carriage return that ends a line as part of it.
    """
    df = spark.read.option("lineSep", LINE_SEP).text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_name").alias("file"), "value")
    return df


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder`` as an endless stream, with their file names.

    Files are taken oldest first; the checkpoint of the query that reads the stream
    records which files were processed, so a restart neither repeats nor skips one.
    """
    reader = spark.readStream.option("lineSep", LINE_SEP)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file"), "value")


def shipped_lines(lines: DataFrame) -> DataFrame:
    """``feed``, ``offset`` and ``line`` of shipped text lines, which hold the three with tabs between them.

    The line itself may hold tabs too. Text that isn't of this form gives nulls in ``feed`` and ``offset``.
    """
    parts = F.split("value", "\t", 3)
    shipped = (F.size(parts) == 3) & F.get(parts, F.lit(1)).rlike(r"^\d{1,18}$")
    return lines.select(F.when(shipped, F.get(parts, F.lit(0))).alias("feed"), F.when(shipped, F.get(parts, F.lit(1))).cast("bigint").alias("offset"),
                        F.when(shipped, F.get(parts, F.lit(2))).otherwise(F.col("value")).alias("line"))
