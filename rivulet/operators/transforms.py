"""Row-level transforms: map, flat-map, filter and per-record process steps.

All are expressions over columns, evaluated inside whole-stage codegen; none shuffles.
Arithmetic widens to 64 bits (or exact decimals) before multiplying, so no 32-bit level
wraps around.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label prefix of the keyed process step: "key is:" in Chinese.
KEY_LABEL_PREFIX = "key是："

EXACT = "decimal(38,0)"


def square(c: Column) -> Column:
    """``c * c`` as a 64-bit integer; null for null."""
    wide = c.cast("bigint")
    return wide * wide


def powers(c: Column, exponents: Sequence[int] = (2, 3)) -> Column:
    """Array of exact powers of ``c`` (decimal(38,0)), in the given order."""
    wide = c.cast(EXACT)
    terms = []
    for e in exponents:
        term = wide
        for _ in range(e - 1):
            term = (term * wide).cast(EXACT)
        terms.append(term)
    return F.array(*terms)


def map_project(df: DataFrame, value: str, out: str, fn=square, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row in, one row out: ``keep`` columns plus ``fn(value)``."""
    return df.select(*keep, fn(F.col(value)).alias(out))


def flat_map(df: DataFrame, array_expr: Column, pos: str = "pos", out: str = "value",
             keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per element of ``array_expr``, with its position; an empty array gives no row."""
    return df.select(*keep, F.posexplode(array_expr).alias(pos, out))


def is_even(c: Column) -> Column:
    """True when ``c`` is even; Spark's remainder keeps the dividend's sign, so -3 is odd."""
    return (c % 2) == 0


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; null counts as false.

    The predicate goes to ``where`` as it is, so comparisons on columns reach the
    Parquet scan as pushed filters.
    """
    return df.where(predicate)


def equals_exactly(c: Column, value: str) -> Column:
    """Case-, blank- and Unicode-exact comparison; null never matches in a filter."""
    return c == F.lit(value)


def tag_matching(df: DataFrame, predicate: Column, tag: str, value: str,
                 keep: Sequence[str] = ("seq",), tag_col: str = "tag") -> DataFrame:
    """Zero or one row per input row: ``(tag, value)`` for rows passing ``predicate``."""
    return filter_rows(df, predicate).select(*keep, F.lit(tag).alias(tag_col), F.col(value))


def process_project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unkeyed per-record step emitting the chosen fields unchanged."""
    return df.select(*columns)


def keyed_process(df: DataFrame, key: str, value: str, prefix: str = KEY_LABEL_PREFIX,
                  keep: Sequence[str] = ("seq",), label: str = "key_label") -> DataFrame:
    """Per-record step that sees its key: ``(prefix + key, value)``.

    The label depends on the row alone, so no exchange is needed to put keys together.
    """
    return df.select(*keep, F.concat(F.lit(prefix), F.col(key)).alias(label), F.col(value))
