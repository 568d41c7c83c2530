"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles;
documents link when their fingerprints differ in few bits, and links chain into groups.

Two fingerprints within ``distance`` bits agree on at least two of ``distance + 2`` bands of
bits. So for every pair of bands, the fingerprints that agree on both form a shard. Each
shard gets a BK-tree, whose children are keyed by their distance to the parent, and a search
follows only edges within the radius. Fingerprints found once leave the tree, so a dense
group costs little more than one search. A shard with very many fingerprints is cut into
cells that hold two slices each, so that every two fingerprints still meet. The trees live
where their shard's rows are: a tree over all fingerprints would outgrow any broadcast.

A text with fewer words than a shingle is one shingle; one without words, null included, has
fingerprint zero, which links like any other. Repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import boxed, in_parts, stage, unboxed
from rivulet.llm.components import components

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
# Fingerprints of one slice of a shard; a cell's tree holds two slices.
SLICE = 20_000
# Shingle hashes whose bits are counted at once.
COUNTED = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: bit i is set when over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[start:start + COUNTED].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the signed 64-bit ``fingerprint`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, text_hash long, fingerprint long")


class BKTree:
    """A BK-tree over 64-bit numbers from which members can be taken out.

    A number taken out still routes searches. Every node counts the members left below it,
    and a search skips branches that have none.
    """

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parent = [-1] * len(values)
        self.left = [1] * len(values)
        self.inside = [True] * len(values)
        for node in range(1, len(values)):
            at = 0
            while True:
                self.left[at] += 1
                edge = (values[node] ^ values[at]).bit_count()
                if edge not in self.children[at]:
                    break
                at = self.children[at][edge]
            self.children[at][edge] = node
            self.parent[node] = at

    def remove(self, node: int) -> None:
        self.inside[node] = False
        while node >= 0:
            self.left[node] -= 1
            node = self.parent[node]

    def near(self, value: int, radius: int) -> list[int]:
        """Members within ``radius`` bits of ``value``."""
        found, ahead = [], [0]
        while ahead:
            node = ahead.pop()
            if not self.left[node]:
                continue
            gap = (value ^ self.values[node]).bit_count()
            if gap <= radius and self.inside[node]:
                found.append(node)
            ahead += [child for edge, child in self.children[node].items() if abs(edge - gap) <= radius]
        return found


def linked(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """For each group of numbers chained by steps of at most ``radius`` bits, a link from
    every other member to the group's first."""
    tree = BKTree(values)
    for first in range(len(values)):
        if not tree.inside[first]:
            continue
        tree.remove(first)
        ahead = [first]
        while ahead:
            for node in tree.near(values[ahead.pop()], radius):
                tree.remove(node)
                ahead.append(node)
                yield values[node], values[first]


def _band_keys(value: Column, distance: int) -> Column:
    """One shard key for every two of ``distance + 2`` bands: the pair's number and its bits."""
    bands = distance + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(bands)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), value.bitwiseAND(F.lit(signed[i] | signed[j])))
                     for k, (i, j) in enumerate(combinations(range(bands), 2))])


def _links(prints: DataFrame, distance: int, slice_size: int) -> DataFrame:
    """Links between distinct ``fingerprint`` values that chain every near pair together."""
    banded = prints.select("fingerprint", F.explode(_band_keys(F.col("fingerprint"), distance)).alias("shard"))
    large = stage(banded.groupBy("shard").count().where(F.col("count") > slice_size)
                  .select("shard", F.ceil(F.col("count") / slice_size).alias("slices")), "simhash_large")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
                        lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other))
    dealt = (banded.join(large, "shard", "left").withColumn("slices", F.coalesce("slices", F.lit(1).cast("long")))
             .select("shard", F.explode(cells).alias("cell"), "fingerprint")
             .repartition("shard", "cell").sortWithinPartitions("shard", "cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([batch[i].to_numpy() for i in range(3)])], axis=1)
            if not rest.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (rest[:2, 1:] != rest[:2, :-1]).any(axis=0)])
            ends = np.r_[starts[1:], rest.shape[1]]
            whole = len(starts) if batch is None else len(starts) - 1
            several = np.flatnonzero(ends[:whole] - starts[:whole] > 1)
            found = [link for g in several
                     for link in linked(rest[2, starts[g]:ends[g]].view(np.uint64).tolist(), distance)]
            rest = rest[:, ends[whole - 1] if whole else 0:]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE,
                          slice_size: int = SLICE) -> DataFrame:
    """The near-duplicate group of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (16 hexadecimal digits), ``component_id``, the
    smallest id in the group (null only if the group has no id at all), and ``kept``, true for
    the group's first document. An empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash_prints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "simhash_firsts")
    groups = stage(components(_links(firsts, distance, slice_size)), "simhash_components")
    named = (groups.join(firsts, F.col("node") == F.col("fingerprint"))
             .groupBy("component").agg(F.min("first").alias("group_first")))
    members = groups.join(named, "component").select(F.col("node").alias("fingerprint"), "group_first")
    # Staged, so that a fingerprint shared by very many documents is split by the join.
    chosen = stage(firsts.join(members, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("group_first", "first").alias("first")), "simhash_groups")
    return prints.join(chosen, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (order == F.col("first")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates: the first of each group stays, all columns unchanged.

    Rows with the same id and text are one document and stay or go together. Options as for
    :func:`near_duplicate_groups`.
    """
    dropped = stage(near_duplicate_groups(docs, **options).where("not kept")
                    .select(F.struct("doc_id", "text_hash").alias("key")).distinct(), "simhash_dropped")
    rows = docs.select(boxed(docs).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    return unboxed(rows.join(dropped, "key", "left_anti"), docs.columns)
