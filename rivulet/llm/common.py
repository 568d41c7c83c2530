"""Helpers shared by the text operators: shared-storage staging, row boxing, word patterns."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root, work_path

# White space as the text operators see it: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` in the cluster's checkpoint directory.

    Only a session running on a single machine may go without that setting; it then gets
    a temporary folder of its own.
    """
    try:
        checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return work_path(spark, job)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage, so a lost executor costs a reread instead of a recomputation, and
    gives the planner true sizes for its join choices.
    """
    path = shared_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame) -> Column:
    """The whole row as one struct, so that working columns can't clash with the caller's."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def unboxed(df: DataFrame, columns: list[str], box: str = "row") -> DataFrame:
    """The original columns back out of a boxed row."""
    return df.select(*[F.col(box)[c].alias(c) for c in columns])


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


class Remembered(dict):
    """The results of ``work`` by word, worked out at a word's first use.

    Forgets everything when it holds ``room`` words, and never keeps words over 40 characters, so
    its size is bounded.
    """

    def __init__(self, work: Callable, room: int):
        super().__init__()
        self.work, self.room = work, room

    def __missing__(self, word):
        found = self.work(word)
        if len(word) <= 40:
            if len(self) >= self.room:
                self.clear()
            self[word] = found
        return found


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of at most ``rows``, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def chosen(share: float, *key: Column) -> Column:
    """True for about ``share`` of all keys, the same ones in every run.

    The whole 64-bit hash is compared, so that shares of one in many billions work too.
    """
    highest = min(2**63 - 1, int(share * 2**64) - 2**63)
    return F.xxhash64(*key) <= F.lit(highest).cast("bigint")

