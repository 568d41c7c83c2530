"""A stored table that merges rewrite in one step: readers see it before a merge or after, never between.

The table is kept in parts. A merge writes the parts that it touches as a new version, and then
one small file that makes the new version count. If it fails before that, nothing has changed.
Merging the same rows again gives the same table, so reruns and replayed batches are harmless. One
writer at a time. Old versions stay for readers that have begun; clear them like any old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"
COMMIT = "version bigint, part bigint"


class StoredTable:
    """A table in ``path`` with one row per ``keys``, whose rows with the greatest ``order`` win.

    ``schema`` has keys, values and ``order``, which is null for rows that any update replaces. ``part`` gives a
    row's part, a whole number that follows from its keys; choose it so that updates touch few parts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], order: str, part: Column):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.part = list(keys), order, part

    def versions(self) -> dict[int, int]:
        """The version that counts for each part; empty for a new table. One small row per part and merge."""
        commits = f"{self.path}/commits"
        # Does nothing unless the table is new.
        self.spark.createDataFrame([], COMMIT).write.mode("ignore").parquet(commits)
        rows = self.spark.read.schema(COMMIT).parquet(commits).groupBy("part").agg(F.max("version").alias("version"))
        return {r.part: r.version for r in rows.collect()}

    def read(self, versions: dict[int, int] | None = None) -> DataFrame:
        """The table, or only the parts in ``versions``."""
        versions = self.versions() if versions is None else versions
        folders = [f"{self.path}/data/version={v}/{PART}={p}" for p, v in sorted(versions.items())]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame) -> None:
        """Replace rows with the same keys and insert the others, rewriting only the parts touched."""
        names = self.schema.fieldNames()
        rows = rows.select(*names)
        now = self.versions()
        touched = [r[0] for r in rows.select(self.part.cast("bigint")).distinct().collect()]
        if not touched:
            return
        values = [n for n in names if n not in self.keys]
        best = F.max(F.struct(self.order, *[v for v in values if v != self.order]))
        both = self.read({p: v for p, v in now.items() if p in set(touched)}).unionByName(rows)
        merged = both.groupBy(*self.keys).agg(best.alias("_best")).select(*self.keys, *[F.col("_best")[v].alias(v) for v in values])
        version = max(now.values(), default=0) + 1
        # The only thing that can be there is what a failed merge of this table left behind.
        merged.withColumn(PART, self.part.cast("bigint")).write.mode("overwrite").partitionBy(PART).parquet(
            f"{self.path}/data/version={version}")
        commit = self.spark.createDataFrame([(version, p) for p in touched], COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
