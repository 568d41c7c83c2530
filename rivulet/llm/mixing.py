"""Mixing sources to target weights, in fixed-length blocks of words.

1. The words of each source, in a scattered but fixed document order, are packed into
   blocks of ``block_words``. A document covers one piece of each block it reaches into.
2. Every output shard draws its source counts from the multinomial distribution of the
   targets. Draws are random, so their sum misses the targets a little: what a source drew
   beyond its quota is left out, and what it lacks follows in closing shards.
3. The n-th draw from a source is mapped to a block through a pseudorandom permutation of
   the source's block numbers, a new one for each pass over the source, so no block comes
   again before all others have come.
4. Draws and pieces meet in a join on (source, block).

Sources are weighted in code-point order, a null source last. A target stops at
``max_repeats`` times the size of its source; what that leaves over goes to the others by
weight. Texts without words, null ones included, take no part. Repeated rows each count.
Running the mix again gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, bound, boxed, stage
from rivulet.operators.scan import default_buckets

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Rounds of the permutation; each swaps about half of the index pairs.
ROUNDS = 24


@dataclass(frozen=True)
class Mix:
    """``sources``: sizes and targets. ``documents``: where each lies in its source.
    ``spans``: the pieces that the mix takes, by output shard and place in it."""

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source. ``sizes`` has one row per source: ``source``, ``source_size``.

    All targets are the same multiple of the weights, apart from those stopped at
    ``max_repeats`` times their source's size. That multiple is found by taking the sources
    in the order in which they would stop. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.get(cycle, F.pmod(F.col("source_no") - 1, F.lit(len(weights)))))
            .withColumn("most", F.col("source_size") * max_repeats)
            .withColumn("rate", rate)
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("rate").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def permuted(index: Column, size: Column, *key: Column, rounds: int = ROUNDS) -> Column:
    """A pseudorandom permutation of 0..size-1 chosen by ``key``, applied to ``index``.

    Each round pairs the indexes x and k - x (mod size) and swaps a pair or not by one
    hashed bit, so every round is a permutation whatever the size.
    """
    def one_round(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        swap = F.getbit(F.xxhash64(F.greatest(x, partner), r, *key), F.lit(0)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, one_round)


def _laid_out(docs: DataFrame, weights, max_repeats, block_words) -> tuple[DataFrame, DataFrame]:
    """Sources with targets and quotas, and documents with their first word's position."""
    sized = stage(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash")), "mix_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0)
    sources = stage(targets.withColumn("blocks", blocks).withColumn("quota", quota.cast("long"))
                    .withColumn("quota_start", F.sum("quota").over(Window.orderBy("source_no")) - F.col("quota")),
                    "mix_sources")

    # A running sum in two levels: about sqrt(n) buckets of sqrt(n) documents, so that neither
    # the buckets of a source nor the documents of a bucket grow with the table.
    buckets = max(1, int(sized.count() ** 0.5))
    rows = (sized.join(sources.select(F.col("source").alias("name"), "source_no"), F.col("source").eqNullSafe(F.col("name")))
            .drop("name").withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets))))
    totals = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
                           F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"))
    so_far = Window.partitionBy("source_no", "bucket").orderBy("text_hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    documents = (rows.withColumn("words", F.sum("size").over(so_far)).withColumn("docs", F.count("*").over(so_far))
                 .join(totals, ["source_no", "bucket"])
                 .select("source_no", (F.col("docs_before") + F.col("docs")).alias("doc_no"), "doc_id", "source",
                         "text_hash", "size", (F.col("words_before") + F.col("words") - F.col("size")).alias("start")))
    return sources, stage(documents, "mix_documents")


def _drawn_blocks(sources: DataFrame, seed: int, shard_blocks: int) -> DataFrame:
    """(source_no, block, shard, place) for every block that an output shard takes."""
    total = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    shards = -(-total // shard_blocks)
    # A draw is a uniform position on the line of all quotas. The line is cut into cells, so
    # that finding the source of a position is a join on the cell.
    draws = sources.sparkSession.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total, 1))).alias("position"))
    end = F.col("quota_start") + F.col("quota")
    line = sources.where("quota > 0").select(
        "source_no", "quota_start", end.alias("quota_end"),
        F.explode(F.sequence(F.floor(F.col("quota_start") / shard_blocks), F.floor((end - 1) / shard_blocks))).alias("cell"))
    drawn = (draws.withColumn("cell", F.floor(F.col("position") / shard_blocks)).join(line, "cell")
             .where("position >= quota_start and position < quota_end")
             .groupBy("source_no", "shard").agg(F.count("*").alias("n")))
    drawn = stage(drawn, "mix_counts")

    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = sources.select("source_no", "quota", "blocks")
    taken = (drawn.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(quotas, "source_no")
             .withColumn("n", F.least("n", F.col("quota") - F.col("first"))).withColumn("offset", F.lit(0).cast("long")))
    lacking = (quotas.join(drawn.groupBy("source_no").agg(F.sum("n").alias("first")), "source_no", "left")
               .withColumn("first", F.coalesce("first", F.lit(0))).withColumn("n", F.col("quota") - F.col("first")).where("n > 0")
               .withColumn("offset", F.sum("n").over(Window.orderBy("source_no")) - F.col("n"))
               .withColumn("shard", F.lit(shards)))
    columns = ["source_no", "blocks", "shard", "first", "n", "offset"]
    slots = (taken.select(columns).unionByName(lacking.select(columns)).where("n > 0")
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"))
             .withColumn("draw", F.col("first") + F.col("k")))
    # The counts are few rows, and so in few tasks; the permutation is worked out on all.
    slots = slots.repartition(default_buckets(slots), "source_no", "draw")
    round_no = F.floor(F.col("draw") / F.col("blocks"))
    return slots.select(
        "source_no",
        permuted(F.pmod("draw", "blocks"), F.col("blocks"), F.col("source_no"), round_no, F.lit(seed)).alias("block"),
        (F.col("shard") + F.when(F.col("shard") == shards, F.floor((F.col("offset") + F.col("k")) / shard_blocks)).otherwise(0)).alias("shard"),
        F.xxhash64("source_no", "draw", F.lit(seed)).alias("place"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> Mix:
    """Plan the mix of ``docs`` (``doc_id``, ``source``, ``text``).

    ``spans`` has a row for each piece taken: ``shard``, ``place`` (blocks of a shard are read in
    this order), ``source_no``, ``doc_no``, ``first_word`` and ``words``.
    """
    sources, documents = _laid_out(docs, weights, max_repeats, block_words)
    last = F.col("start") + F.col("size") - 1
    pieces = documents.where("size > 0").select(
        "source_no", "doc_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))).alias("block"))
    first = F.greatest(F.lit(0).cast("long"), F.col("block") * block_words - F.col("start"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("start"))
    spans = (_drawn_blocks(sources, seed, shard_blocks).join(pieces, ["source_no", "block"])
             .select("shard", "place", "source_no", "doc_no", first.alias("first_word"), (end - first).alias("words")))
    return Mix(sources, documents, spans)


def taken_words(mix: Mix) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes from it."""
    taken = mix.spans.groupBy("source_no", "doc_no").agg(F.sum("words").alias("taken"))
    return (mix.documents.join(taken, ["source_no", "doc_no"], "left")
            .join(mix.sources.select("source_no", "source_size", "target"), "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row per piece taken, with the columns of ``docs``.

    ``text`` is the piece, white space between its words kept, and ``n_chars`` its length. A
    document taken whole within one block stays whole. Options as for :func:`mix_sources`.
    """
    mix = mix_sources(docs, **options)
    spans = mix.spans.join(mix.documents.select("source_no", "doc_no", "doc_id", "source", "text_hash"), ["source_no", "doc_no"])
    keys = ["doc_id", "source", "text_hash"]
    # A document has few pieces for its length, each taken at most max_repeats times.
    spans = stage(spans.groupBy(F.struct(*keys).alias("key")).agg(F.collect_list(F.struct("first_word", "words")).alias("spans")), "mix_spans")
    # Repeated rows are listed one by one in the spans, so their text is needed once.
    texts = (docs.select(boxed(docs).alias("row"), F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("key"))
             .groupBy("key").agg(F.first("row").alias("row")))

    def cut(words: Column) -> Column:
        return F.transform("spans", lambda s: F.array_join(F.slice(words, s["first_word"] + 1, s["words"]), ""))

    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    pieces = texts.join(spans, "key").select("row", F.explode(bound(words, cut)).alias("piece"))
    changed = {"text": F.col("piece"), "n_chars": F.char_length("piece").cast("long")}
    return pieces.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
