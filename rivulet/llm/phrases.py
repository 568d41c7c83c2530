"""Phrases whose words occur together more often than apart, counted over all documents.

Mined after Savasere, Omiecinski and Navathe. The documents are dealt into a few shards. A phrase
that is frequent overall must be frequent, by a support lowered in proportion, in at least one of them:
with ``shards`` shards, ``support / shards`` rounded up. So each shard is mined completely first, the
phrases that are frequent in some shard are the candidates, and a second pass counts
those, and only those, exactly over all documents.

A shard is large, so many tasks mine it together. The first pass handles phrases as hashes, dealt
out by their first bits: a clash of hashes only adds a candidate, which the exact count drops.

A null text has no words. A null language counts as ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stage

SUPPORT, LONGEST, TOP = 10, 3, 2000
# Percent of a phrase's occurrences that must lie in one longer phrase for it to be left out.
COVERED = 50
SHARDS = 4
# Bytes of text that a task counts at a time.
CHUNK = 8_000_000
# Words in the documents for each part that hashes are dealt into.
PART = 2_000_000
# Most candidates that are sent to the tasks as a bitmap, and bits of the bitmap for each.
SENT, BITS = 16_000_000, 16
# Lower-case Latin letters, blanks for tabs, and full stops for all that ends a piece.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
END = b"."
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes, so that every bit depends on all."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ODD
    return hashes ^ (hashes >> np.uint64(29))


class Chunk:
    """Counted phrases of some texts of one language.

    Words have numbers of their own here, and so have the phrases of each length, so counts are
    exact. ``hashes(length)`` has a hash for each phrase that is the same everywhere.
    """

    def __init__(self, lang: str, texts: list[bytes], longest: int):
        folded = END.join(texts).translate(FOLDED).replace(END, b" . ")
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[END]  # the end of a piece is word 0
        self.words = np.fromiter(map(numbers.__getitem__, folded.split()), np.int64)
        self.names = list(numbers)
        seed = xxhash.xxh64_intdigest(lang)
        own = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.names), np.uint64, len(self.names))
        # By length: first word and count of each phrase, and its hash.
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = np.flatnonzero(self.words)
        self.total = len(at)
        phrase = self.words[at]
        for length in range(1, longest + 1):
            _, first, phrase, counts = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
            start = at[first]
            hashes = own[self.words[start]]
            for k in range(1, length):
                hashes = mixed(hashes) + own[self.words[start + k]]
            self.found.append((start, counts, mixed(hashes)))
            if length < longest:
                follows = np.append(self.words, 0)[at + length]
                at, phrase = at[follows > 0], phrase[follows > 0] * len(self.names) + follows[follows > 0]

    def text(self, start: int, length: int) -> bytes:
        """The phrase of ``length`` words from word ``start`` on."""
        return b" ".join(self.names[w] for w in self.words[start:start + length].tolist())


def chunks(batches: Iterator[pa.RecordBatch], longest: int, size: int = CHUNK) -> Iterator[tuple[str, Chunk]]:
    """The phrases of texts (``lang``, ``text``), about ``size`` bytes of text at a time."""
    texts, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            texts[lang].append(raw)
            held += len(raw)
            if held >= size:
                for name in list(texts):
                    yield name, Chunk(name, texts.pop(name), longest)
                held = 0
    for name in list(texts):
        yield name, Chunk(name, texts.pop(name), longest)


def lowered(support: int, shards: int) -> int:
    """The count that a phrase with ``support`` occurrences must reach in one of ``shards`` shards at least."""
    return -(-support // shards)


def frequent_hashes(texts: DataFrame, support: int, shards: int, longest: int, parts: int) -> DataFrame:
    """The hashes of phrases that are frequent in some shard: ``part`` and ``found``, packed 32-bit numbers.

    ``part`` follows from the hash's upper half and ``found`` holds the lower halves.
    """
    least = lowered(support, shards)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunks(batches, longest):
            hashes = np.concatenate([h for _, _, h in chunk.found])
            counts = np.minimum(np.concatenate([c for _, c, _ in chunk.found]), least).astype(np.uint8)
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            low, counts = hashes[order].astype(np.uint32), counts[order]
            own = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array([low[ends[p]:ends[p + 1]].tobytes() for p in own], pa.binary()),
                 pa.array([counts[ends[p]:ends[p + 1]].tobytes() for p in own], pa.binary())], ["part", "low", "counts"])

    def shared(table: pa.Table) -> pa.Table:
        found = []
        for shard in table["shard"].unique():
            own = table.filter(pc.equal(table["shard"], shard))
            low, at = np.unique(np.frombuffer(b"".join(own["low"].to_pylist()), np.uint32), return_inverse=True)
            counts = np.bincount(at, np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint8))
            found.append(low[counts >= least])
        return pa.table({"part": table["part"][:1], "found": pa.array([np.unique(np.concatenate(found)).tobytes()], pa.binary())})

    # A shard is every so-manieth partition of the input.
    mined = texts.mapInArrow(local, "part bigint, low binary, counts binary").withColumn("shard", F.spark_partition_id() % shards)
    return mined.groupBy("part").applyInArrow(shared, "part bigint, found binary")


def bitmap(candidates: DataFrame, size: int) -> np.ndarray:
    """A bit for each candidate at its hash's place among ``size``, a power of two. At most ``SENT`` candidates may come."""
    bits = np.zeros(size >> 3, np.uint8)
    for row in candidates.toArrow().to_pylist():
        at = place(np.frombuffer(row["found"], np.uint32).astype(np.uint64), np.uint64(row["part"]), size)
        np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
    return bits


def place(low: np.ndarray, part: np.ndarray, size: int) -> np.ndarray:
    """The place of hashes, given by their lower halves and parts, in a bitmap."""
    return (mixed(low + (part << np.uint64(32))) & np.uint64(size - 1)).astype(np.int64)


def phrase_counts(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """How often each frequent phrase of up to ``longest`` words occurs: ``lang``, ``phrase``, ``words``, ``f``.

    Only phrases with ``support`` occurrences or more are returned, and for each language the
    number of all its words, as the phrase of 0 words.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    # Words have about six bytes; the parts only need to be of a manageable size.
    parts = max(64, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6 // PART)
    candidates = stage(frequent_hashes(texts, support, shards, longest, parts), "phrase_candidates")
    number = (candidates.agg(F.sum(F.octet_length("found"))).first()[0] or 0) // 4
    size = 1 << max(16, (number * BITS - 1).bit_length())
    # With more candidates than can be sent, the second pass counts every phrase: more work, the same result.
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(candidates, size)) if number <= SENT else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in chunks(batches, longest):
            yield counted(lang, [b""], 0, [chunk.total])
            for length, (start, counts, hashes) in enumerate(chunk.found, 1):
                if bits is not None:
                    at = place(hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) % np.uint64(parts), size)
                    kept = (bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                    start, counts = start[kept], counts[kept]
                for i in range(0, len(start), 50_000):
                    names = [chunk.text(s, length) for s in start[i:i + 50_000].tolist()]
                    yield counted(lang, names, length, counts[i:i + 50_000])

    def counted(lang: str, names: list[bytes], length: int, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()).cast(pa.string()),
             pa.array(np.full(len(names), length), pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "words", "f"])

    found = texts.mapInArrow(count, "lang string, phrase string, words int, f bigint")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= support) | (F.col("words") == 0))


def joined(words: Column, start: int | Column, length: Column) -> Column:
    """``length`` words from ``start`` on, counted from 1, as text."""
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP, covered: int = COVERED,
                 shards: int = SHARDS) -> DataFrame:
    """The phrases of each language that hold together best: at most ``top``, by falling score.

    Cut in two, a phrase with ``a`` occurrences has parts with ``l`` and ``r`` occurrences, and scores
    ``1000000 * a * a / (l * r)``, rounded down; the cut with the lowest score counts. Phrases are left
    out if at least ``covered`` percent of their occurrences lie within one longer phrase.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    """
    counts = stage(phrase_counts(docs, support, longest, shards), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(words, 1, F.col("k")).alias("left"),
                       joined(words, F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, number in (("left", "l"), ("right", "r")):
        parts = counts.where(F.col("words").between(1, longest - 1)).select("lang", F.col("phrase").alias(side), F.col("f").alias(number))
        cuts = cuts.join(parts, ["lang", side])
    # Products of counts may pass 64 bits; the quotient never does, as no part is rarer than the phrase.
    cuts = cuts.withColumn("score", F.expr("(1000000 * CAST(a AS DECIMAL(19,0)) * a) div (CAST(l AS DECIMAL(19,0)) * r)"))
    best = F.min(F.struct("score", "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(best.alias("cut"))
    # Every shorter phrase inside a phrase, with the most frequent phrase that it lies in.
    inner = phrases.where("words > 2").select("lang", "a", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("start"))
    longer = inner.groupBy("lang", joined(F.col("w"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    # The best of each part of a language first, so that no task sorts a whole language.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                              F.col("cut.score").alias("score"))
