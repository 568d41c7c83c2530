"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once; the hash picks a bin, and each bin keeps its smallest hash.
A bin that stays empty borrows from a full one: each empty bin has its own random order of
all bins and takes the first full one, so that two texts with the same full bins borrow
alike (optimal densification). Only the low-order bits of each bin are stored. Equal bits in
different texts are then partly chance, which the likeness is corrected for.

A text with fewer words than a shingle is one shingle. Texts without words, null ones included,
have the fingerprint of only zeros, and are wholly alike among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, bound, stage
from rivulet.operators.scan import default_buckets, order_splits, with_bucket

SHINGLE_WORDS = 5
# Bins per fingerprint, a power of two, and stored bits per bin, as two hexadecimal digits.
BINS = 128
BITS = 8


def _shingles(text: Column, shingle_words: int) -> Column:
    def hashed(words: Column) -> Column:
        count = F.size(words)
        starts = F.sequence(F.lit(0), F.greatest(count - shingle_words, F.lit(0)))
        several = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]))
        return F.when(count == 0, F.array().cast("array<bigint>")).otherwise(several)

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (BINS - 1).bit_length())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint of a text: ``BINS`` times ``BITS`` bits in hexadecimal digits."""
    def lowest(hashes: Column) -> Column:
        """The smallest hash of each full bin: where a run of one bin starts in the sorted hashes."""
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, F.greatest(i - 1, F.lit(0))))))

    def packed(full: Column) -> Column:
        low = F.lit((1 << BITS) - 1)

        def borrowed(i: Column) -> Column:
            return F.array_min(F.transform(full, lambda v: F.xxhash64(i, _bin(v)).bitwiseAND(F.lit(-1 << BITS))
                                           .bitwiseOR(v.bitwiseAND(low))))

        def digits(bins: Column) -> Column:
            def one(i: Column) -> Column:
                own = bound(F.array_position(bins, i), lambda at: F.when(at > 0, F.get(full, (at - 1).cast("int"))))
                value = F.coalesce(own, borrowed(i)).bitwiseAND(low)
                return F.substring(F.hex(value + (1 << BITS)), 2, 2)
            return F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), one), "")

        return F.when(F.size(full) == 0, F.lit("0" * (BINS * BITS // 4))).otherwise(bound(F.transform(full, _bin), digits))

    return bound(bound(F.sort_array(_shingles(text, shingle_words)), lowest), packed)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two texts have in common, from their fingerprints."""
    width = BITS // 4
    places = F.sequence(F.lit(1), F.lit(BINS * width), F.lit(width))
    equal = F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(width)) == F.substring(b, i, F.lit(width))))
    chance = 2.0 ** -BITS
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))


def with_next(docs: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next lower ``doc_id``.

    The last document's next is the first. Null ids come last, and rows with the same id
    follow each other by ``text_hash``. Ids are cut into ranges, one task each; the first document
    of every range also goes to the range before it in this order, as a guest that is only looked at.
    """
    buckets = buckets or default_buckets(docs)
    ranged = with_bucket(docs, "doc_id", order_splits(docs, "doc_id", buckets), "range_no")
    order = F.struct("doc_id", "text_hash")
    # One row per range.
    firsts = stage(ranged.groupBy("range_no").agg(F.max(order).alias("first")), "minhash_firsts")
    along = Window.orderBy("range_no")
    everything = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = firsts.select("range_no", "first", F.coalesce(F.lead("range_no").over(along), F.min("range_no").over(everything)).alias("host"))
    sent = (ranged.join(F.broadcast(hosts), "range_no")
            .withColumn("to", F.explode(F.when(order == F.col("first"), F.array(
                F.struct(F.lit(False).alias("guest"), "range_no"), F.struct(F.lit(True).alias("guest"), F.col("host").alias("range_no"))))
                .otherwise(F.array(F.struct(F.lit(False).alias("guest"), "range_no"))))))
    inside = Window.partitionBy("to.range_no").orderBy("to.guest", F.col("doc_id").desc_nulls_last(), F.col("text_hash").desc())
    return (sent.withColumn("next", F.lead(F.struct(*columns)).over(inside)).where("not to.guest")
            .drop("range_no", "first", "host", "to"))


def compare_edited(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """How alike every document (``doc_id``, ``text``) is to an edited copy and to its neighbour.

    The edit replaces the last third of the characters by as many from the start of the next
    document (see :func:`with_next`), or by all it has.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words)), ["text", "fingerprint"])
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next.text", F.lit(1), third))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                       F.col("next.fingerprint").alias("next_fingerprint"))
    rows = rows.select("*", fingerprint(F.col("edited"), shingle_words).alias("edited_fingerprint"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
