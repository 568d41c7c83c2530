"""Exact deduplication by content, shuffling only rows whose content may occur twice.

A first pass hashes every text into a blocked Bloom filter that keeps the bits set by two
rows or more. A text that occurs once almost always has a bit that no other row has set,
so a second pass lets it straight through. Only the others are shuffled and compared by
their SHA-256 digest, which decides. A crowded filter sends more rows through the exact
comparison; it never changes the result.

Texts are equal when they are identical after deleting white space. Of equal texts, the
row with the most characters stays, then the one with the smallest id. A null text counts
as empty, a null id comes after all others, and of fully repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import SPACE, boxed, stage, unboxed

# Bits in one bitmap of the filter, as Spark's bitmap functions lay them out (4 KB).
BITMAP_BITS = 32768
# Bitmaps in the filter. 4096 make 16 MB, the most that is ever broadcast.
BITMAPS = 4096
PROBES = 3


def content_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as lower-case hexadecimal digits."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", ""), 256)


def _bitmap_no(digest: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(bitmaps))


def _bits(digest: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BITMAP_BITS)) for i in range(PROBES)]


def repeat_filter(digests: DataFrame, bitmaps: int = BITMAPS) -> DataFrame:
    """The filter's bitmaps: one row per bitmap, with the bits that at least two rows set.

    ``digests`` has a column ``digest``. The result has at most ``bitmaps`` rows of 4 KB.
    """
    bits = digests.select(_bitmap_no(F.col("digest"), bitmaps).alias("bitmap_no"),
                          F.explode(F.array(*_bits(F.col("digest")))).alias("bit"))
    repeated = bits.groupBy("bitmap_no", "bit").count().where("count > 1")
    return repeated.groupBy("bitmap_no").agg(F.expr("bitmap_construct_agg(bit)").alias("bitmap"))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1


def with_repeat_flag(df: DataFrame, bitmaps: DataFrame, count: int = BITMAPS) -> DataFrame:
    """Add ``repeated``: false only for rows whose ``digest`` surely occurs once."""
    seen = F.lit(True)
    for bit in _bits(F.col("digest")):
        seen = seen & _is_set(F.col("bitmap"), bit)
    return (df.withColumn("bitmap_no", _bitmap_no(F.col("digest"), count))
            .join(F.broadcast(bitmaps), "bitmap_no", "left")
            .withColumn("repeated", F.col("bitmap").isNotNull() & seen)
            .drop("bitmap_no", "bitmap"))


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """Sorts the row that stays first."""
    return F.struct((-n_chars).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def label_copies(docs: DataFrame, bitmaps: int = BITMAPS) -> DataFrame:
    """Which row each document is a copy of.

    Reads ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``keep_id`` (the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``. An empty table gives an
    empty result.
    """
    digests = stage(docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                                content_digest(F.col("text")).alias("digest")), "exact_digests")
    flagged = with_repeat_flag(digests, stage(repeat_filter(digests, bitmaps), "exact_filter"), bitmaps)
    single = flagged.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))

    # Rows alike in id and length are counted, and told apart again after the join.
    rest = flagged.where("repeated").groupBy("digest", "doc_id", "n_chars").count()
    rest = stage(rest, "exact_repeated")
    # Staged, so that the join below sees two plain shuffles and can split a hot digest.
    groups = stage(rest.groupBy("digest").agg(
        F.min(_preference(F.col("n_chars"), F.col("doc_id"))).alias("first"),
        F.sum("count").alias("group_size")), "exact_groups")
    first = _preference(F.col("n_chars"), F.col("doc_id")).eqNullSafe(F.col("first"))
    several = (rest.join(groups, "digest")
               .select("*", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
               .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                       (first & (F.col("copy") == 1)).alias("kept"), F.col("digest").alias("text_sha256")))
    return single.unionByName(several)


def drop_copies(docs: DataFrame, bitmaps: int = BITMAPS) -> DataFrame:
    """The documents without copies, all columns unchanged.

    Texts that occur once never shuffle; of the others, each task first keeps the best row
    of every group it sees.
    """
    rows = docs.select(boxed(docs).alias("row"), content_digest(F.col("text")).alias("digest"))
    flagged = with_repeat_flag(rows, stage(repeat_filter(rows.select("digest"), bitmaps), "exact_filter"), bitmaps)
    best = F.struct(_preference(F.char_length(F.coalesce("row.text", F.lit(""))), F.col("row.doc_id")),
                    F.xxhash64("row"))
    several = flagged.where("repeated").groupBy("digest").agg(F.min_by("row", best).alias("row"))
    return unboxed(flagged.where(~F.col("repeated")).select("row").unionByName(several.select("row")), docs.columns)
