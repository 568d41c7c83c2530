"""Combining inputs: union of same-typed inputs, and tagged pairing of two differently typed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(TypeError):
    """Raised when inputs to a union differ in column names or types."""


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept. Column names and types must match exactly.

    ``unionByName`` would silently widen types; a mismatch is an error here instead.
    """
    expected = [(f.name, f.dataType) for f in first.schema.fields]
    out = first
    for other in others:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if sorted(got, key=lambda x: x[0]) != sorted(expected, key=lambda x: x[0]):
            raise SchemaMismatch(f"union inputs differ: {expected} vs {got}")
        out = out.unionByName(other)
    return out


def connect(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str,
            columns: Sequence[str] | None = None, side: str = "side") -> DataFrame:
    """One tagged table holding both inputs; each keeps its own columns, null elsewhere."""
    tagged = (left.withColumn(side, F.lit(left_tag))
              .unionByName(right.withColumn(side, F.lit(right_tag)), allowMissingColumns=True))
    if columns is not None:
        tagged = tagged.select(side, *[c for c in columns if c != side])
    return tagged


def side_of(connected: DataFrame, tag: str, columns: Sequence[str], side: str = "side") -> DataFrame:
    """Read one input back from a connected table, with its own columns."""
    return connected.where(F.col(side) == tag).select(*columns)
