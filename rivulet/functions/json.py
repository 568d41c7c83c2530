"""Compact JSON rendering of records, JVM-side.

``to_json(struct(...))`` keeps the field order given, writes no spaces, leaves null fields
out, escapes strings and keeps non-ASCII characters as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FIELDS = ("id", "ts", "vc")


def json_object(fields: Sequence[str] = READING_FIELDS) -> Column:
    """One compact JSON object per row with ``fields`` as keys, in that order."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def json_array(structs: Column) -> Column:
    """A JSON array text from an array of structs."""
    return F.to_json(structs)
