"""Text sinks: labelled lines and plain line files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_SEP = "\n"


def labelled(values: Sequence[Column], label: str | None = None, sep: str = ",") -> Column:
    """One printable line per row: ``label> v1,v2`` (or just the values without a label)."""
    body = F.concat_ws(sep, *[v.cast("string") for v in values])
    return F.concat(F.lit(f"{label}> "), body) if label else body


def write_lines(df: DataFrame, text: str, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write column ``text`` as lines, one per row, optionally one folder per partition value.

    The line separator is a bare line feed, so carriage returns inside a line survive.
    """
    writer = df.select(*partition_by, F.col(text).alias("value")).write.mode(mode).option("lineSep", LINE_SEP)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
