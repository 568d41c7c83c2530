"""Strict parsing of comma-separated lines into typed columns, as JVM-side expressions.

Lines have no header and no quoting. A field is numeric when, after leading and trailing
white space (blanks, tabs, carriage returns, line feeds) is removed, it is an optionally
signed run of ASCII digits that fits the target type. Surplus fields are ignored and
empty trailing fields are kept; text fields are taken exactly as written.

Parsing runs as stacked projections: split once, trim each field once, then cast and
check. Each step is computed once per row. One flat expression would repeat the split
and the trim inside every ``CASE`` branch, where common-subexpression elimination
cannot reach.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ","
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
EDGE_SPACE = r"^\s+|\s+$"

NUMERIC_TYPES = ("int", "bigint")

_FIELDS, _COUNT = "_p_fields", "_p_count"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def strict_integer(c: Column, dtype: str) -> Column:
    """The integer in text ``c``, or null when it is not a decimal integer that fits ``dtype``."""
    text = trim_space(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def split_fields(line: Column) -> Column:
    """All fields of a line, empty trailing fields included."""
    return F.split(line, SEPARATOR, -1)


def _trimmed(pos: int) -> str:
    return f"_p_trim{pos}"


def _valid(pos: int, dtype: str) -> str:
    return f"_p_ok{pos}_{dtype}"


def _stage_fields(df: DataFrame, line: str, numeric: Mapping[int, set[str]], width: int) -> DataFrame:
    """Split once, then trim each numeric position once and test it once per needed type."""
    df = df.select("*", split_fields(F.col(line)).alias(_FIELDS))
    df = df.select("*", F.size(_FIELDS).alias(_COUNT),
                   *[trim_space(F.get(F.col(_FIELDS), pos)).alias(_trimmed(pos)) for pos in sorted(numeric)])
    checks = []
    for pos, dtypes in sorted(numeric.items()):
        text = F.col(_trimmed(pos))
        for dtype in sorted(dtypes):
            checks.append(F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype)).alias(_valid(pos, dtype)))
    return df.select("*", *checks)


def _reason(line: str, layout: Sequence[tuple[str, str]]) -> Column:
    needed = len(layout)
    reason = (F.when(F.col(line) == "", F.lit("empty line"))
              .when(F.col(_COUNT) < needed, F.format_string(f"too few fields: %d of {needed}", F.col(_COUNT))))
    for pos, (name, dtype) in enumerate(layout):
        if dtype in NUMERIC_TYPES:
            reason = reason.when(F.col(_valid(pos, dtype)).isNull(), F.lit(f"bad number in field {name}"))
    return reason.otherwise(F.lit(None).cast("string"))


def _drop_stage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_p_")])


def parse_columns(df: DataFrame, layout: Sequence[tuple[str, str]], line: str = "line",
                  reason: str = "reason") -> DataFrame:
    """``df`` plus one typed column per layout field and ``reason`` (null when the line is valid).

    ``layout`` lists ``(name, type)`` by position; type is ``string``, ``int`` or ``bigint``.
    """
    numeric = {pos: {dtype} for pos, (_, dtype) in enumerate(layout) if dtype in NUMERIC_TYPES}
    staged = _stage_fields(df, line, numeric, len(layout))
    typed = [(F.col(_valid(pos, dtype)) if dtype in NUMERIC_TYPES else F.get(F.col(_FIELDS), pos)).alias(name)
             for pos, (name, dtype) in enumerate(layout)]
    return _drop_stage(staged.select("*", *typed, _reason(line, layout).alias(reason)))


def check_by_layout(df: DataFrame, layouts: Mapping[str, Sequence[tuple[str, str]]], key: str,
                    line: str = "line", reason: str = "reason") -> DataFrame:
    """``df`` plus ``reason``, checking each row against the layout named by column ``key``.

    Splitting and trimming are shared by all layouts, so the table is read and each line
    split once, whatever the number of layouts.
    """
    numeric: dict[int, set[str]] = {}
    for layout in layouts.values():
        for pos, (_, dtype) in enumerate(layout):
            if dtype in NUMERIC_TYPES:
                numeric.setdefault(pos, set()).add(dtype)
    width = max(len(layout) for layout in layouts.values())
    staged = _stage_fields(df, line, numeric, width)
    chosen = None
    for name, layout in layouts.items():
        cond = F.col(key) == name
        chosen = F.when(cond, _reason(line, layout)) if chosen is None else chosen.when(cond, _reason(line, layout))
    chosen = chosen.otherwise(F.lit("unknown feed"))
    return _drop_stage(staged.select("*", chosen.alias(reason)))


def parse_fields(line: Column, layout: Sequence[tuple[str, str]]) -> tuple[list[Column], Column]:
    """Typed field columns and a reject reason as single expressions, for use inside a larger
    projection. Prefer :func:`parse_columns` on whole tables: it computes each step once."""
    fields = split_fields(line)
    count = F.size(fields)
    needed = len(layout)
    typed: list[Column] = []
    reason = (F.when(line == "", F.lit("empty line"))
              .when(count < needed, F.format_string(f"too few fields: %d of {needed}", count)))
    for pos, (name, dtype) in enumerate(layout):
        raw = F.get(fields, pos)
        if dtype in NUMERIC_TYPES:
            value = strict_integer(raw, dtype)
            reason = reason.when(value.isNull(), F.lit(f"bad number in field {name}"))
        else:
            value = raw
        typed.append(value.alias(name))
    return typed, reason.otherwise(F.lit(None).cast("string"))
