"""A caller's own logic over the rows of a key in order, one row at a time, with state of its own.

:func:`process` runs it over tables; :mod:`rivulet.streaming.ordered` runs the same logic on streams. A
key's rows are sorted by Spark, which spills to disk, and pass by in Arrow batches. So a key may
hold any number of rows: memory only has to hold the logic's state.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# From the state so far (None at first) and a row, to the new state and rows to emit.
Step = Callable[[Any, Any], tuple[Any, Iterable[tuple]]]
ROWS = 10_000


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch from rows of plain values."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def by_side(steps: dict[str, Step], side: str = "side") -> Step:
    """One logic out of one for each side; all see and change the same state."""
    return lambda state, row: steps[getattr(row, side)](state, row)


def process(rows: DataFrame, key: str, order: Sequence[str], step: Step, out: StructType,
            finish: Callable[[Any, Any], Iterable[tuple]] | None = None) -> DataFrame:
    """Feed each key's rows to ``step`` in ``order``; returns all rows that it emits.

    ``step(state, row)`` gets the row with its columns as attributes. ``finish(key, state)`` may emit
    more rows once a key has no further ones. A key's rows pass through one task, as the logic
    needs them in order. Null keys form one group.
    """
    schema, names = to_arrow_schema(out), rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("Record", names, rename=True)
        at = names.index(key)
        started, current, state, emitted = False, None, None, []
        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or values[at] != current:
                    if started and finish:
                        emitted.extend(finish(current, state))
                    started, current, state = True, values[at], None
                state, new = step(state, record._make(values))
                emitted.extend(new)
                if len(emitted) >= ROWS:
                    yield record_batch(emitted, schema)
                    emitted = []
        if started and finish:
            emitted.extend(finish(current, state))
        yield record_batch(emitted, schema)

    return rows.repartition(F.col(key)).sortWithinPartitions(key, *order).mapInArrow(run, out)
