"""User-defined logic that column expressions cannot state, run through Arrow batches.

Built-in expressions come first everywhere else. These operators cover the rest:

* :func:`apply_scalar`  a vectorised function of one column (``arrow_udf``)
* :func:`expand`        a function emitting any number of rows per input row (``mapInArrow``)
* :func:`ordered_fold`  an order-sensitive fold per key. With a ``merge`` function, segments
  of a key fold in parallel and merge in order; without one, each key's rows stream
  through one task in order, a batch at a time.
* :func:`co_process`    logic over the rows of two inputs that share a key and its state, in
  one ordered pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from rivulet.operators.combine import connect
from rivulet.operators.ordered import Step, by_side, process, record_batch
from rivulet.operators.scan import BUCKET, KEY, prepare


# pandas types that keep whole numbers exact next to nulls.
EXACT = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def apply_scalar(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, out: str,
                 return_type: DataType | str, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """``keep`` columns plus ``fn(column)``, where ``fn`` maps a pandas Series to a Series.

    Whole numbers arrive in pandas' nullable types, so that a null beside them costs no digits.
    """
    def run(values: pa.Array) -> pa.Array:
        return pa.Array.from_pandas(fn(values.to_pandas(types_mapper=EXACT.get)))

    return df.select(*keep, F.arrow_udf(run, return_type)(F.col(column)).alias(out))


def expand(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], out_schema: StructType,
           keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and emit one output row per tuple it yields.

    Output rows are ``keep`` columns of the input row followed by the yielded values;
    ``out_schema`` describes all of them.
    """
    arrow_schema = to_arrow_schema(out_schema)
    keep = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                head = tuple(rec[k] for k in keep)
                rows.extend(head + tuple(v) for v in fn(rec))
            yield record_batch(rows, arrow_schema)

    return df.mapInArrow(run, out_schema)


def _comparable(values: tuple) -> tuple:
    """Group values with None for not-a-number, which doesn't equal itself."""
    return tuple(v if v == v else None for v in values)


def _fold_sorted(df: DataFrame, group_cols: list[str], sort_cols: list[str], value_cols: list[str],
                 start: Callable[[], object], absorb: Callable[[object, tuple], object],
                 emit: Callable[[tuple, object], tuple], out_schema: StructType) -> DataFrame:
    """Cluster rows by ``group_cols``, sort them, and fold each group in one ordered pass.

    Partitions stream through ``mapInArrow`` one Arrow batch at a time, so memory stays
    bounded however long a group is; each call folds many groups.
    """
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows = None, None, []
        for batch in batches:
            groups = zip(*(batch[c].to_pylist() for c in group_cols))
            values = zip(*(batch[c].to_pylist() for c in value_cols))
            for g, v in zip(groups, values):
                g = _comparable(g)
                if g != current:
                    if current is not None:
                        rows.append(emit(current, state))
                    current, state = g, start()
                state = absorb(state, v)
            if len(rows) >= 10_000:
                yield record_batch(rows, arrow_schema)
                rows = []
        if current is not None:
            rows.append(emit(current, state))
        yield record_batch(rows, arrow_schema)

    clustered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols)
    return clustered.mapInArrow(run, out_schema)


def ordered_fold(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 zero: Callable[[], tuple], step: Callable[[tuple, object], tuple],
                 state_schema: StructType,
                 merge: Callable[[tuple, tuple], tuple] | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Fold ``value`` per key in ``order``: ``state = step(state, value)`` from ``zero()``.

    Returns one row per key: the key columns and the final state fields.

    With ``merge`` (``merge(a, b)`` is the state of segment ``a`` followed by segment
    ``b``), rows are cut into ``(key, bucket)`` segments of contiguous arrival ranges.
    Segments fold in parallel, so a hot key spreads over many tasks, and then each key's
    segment states (at most one per bucket) merge in bucket order. Without ``merge``,
    each key's rows go through one task in order.
    """
    keys = list(keys)
    key_schema = [df.schema[k] for k in keys]
    out_schema = StructType([*key_schema, *state_schema.fields])

    def absorb(state, v):
        return step(state, v[0])

    def emit(group, state):
        return (*group, *state)

    if merge is None:
        return _fold_sorted(df.select(*keys, order, value), keys, [order], [value],
                            zero, absorb, emit, out_schema)

    seg_schema = StructType([*key_schema, StructField(BUCKET, IntegerType()), *state_schema.fields])
    segmented = prepare(df.select(*keys, order, value), keys, order, buckets).drop(KEY)
    segments = _fold_sorted(segmented, [*keys, BUCKET], [order], [value], zero, absorb, emit, seg_schema)

    state_fields = state_schema.fieldNames()

    def merge_in(state, v):
        return tuple(v) if state is None else merge(state, tuple(v))

    return _fold_sorted(segments, keys, [BUCKET], state_fields, lambda: None, merge_in, emit, out_schema)


def co_process(inputs: dict[str, DataFrame], key: str, order: str, steps: dict[str, Step], out: StructType,
               finish: Callable[[object, object], Iterable[tuple]] | None = None) -> DataFrame:
    """Run one logic for each of two inputs over the state of their common ``key``, both taken together in ``order``.

    ``inputs`` and ``steps`` are by side. Every step sees and changes the same state and may emit
    rows, as may ``finish(key, state)`` after a key's last row. On equal ``order`` the side named first
    comes first. The logic sees all rows of a key, one at a time, so no key has to fit in memory.
    """
    left, right = inputs
    rows = connect(inputs[left], inputs[right], left, right).withColumn("_second", F.col("side") == right)
    return process(rows, key, [order, "_second"], by_side(steps), out, finish)
