"""The text operators applied to the ``documents`` table of a folder, each as one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (bpe, byte_bpe, exact, fill_middle, language, minhash, mixing, passages, phrases, secrets, simhash,
                         toxicity)
from rivulet.sources.tables import read_table


def held_out() -> Column:
    """True for the quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, next to its source's target."""
    return mixing.taken_words(mixing.mix_sources(read_table(spark, folder, "documents")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Learn toxicity from the labelled documents that aren't held out."""
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def encoded_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of each text, and the digests of the ids and of the text decoded from them.

    They replace columns of ``docs`` with the same names.
    """
    made = {"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256),
            "decoded_sha256": F.sha2("decoded", 256), "ids": F.col("ids")}
    kept = [c for c in docs.columns if c not in made]
    coded = bpe.code_documents(docs.select(*[F.col(f"`{c}`") for c in kept]), bpe.WordBpe.load(tokenizer_folder))
    return coded.select(*[F.col("row")[c].alias(c) for c in kept if c != "text"], *[value.alias(name) for name, value in made.items()])


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The number of tokens of each document, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoded_documents(docs, tokenizer_folder).drop("ids")


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprint of each document is to that of an edited copy, and to its neighbour's."""
    return minhash.compare_edited(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language(docs.where(~held_out()))
    return language.identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other random-looking strings."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others, near copies included."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row each document is a copy of, white space aside."""
    return exact.label_copies(read_table(spark, folder, "documents"))


def byte_token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The number of byte-level tokens of each document, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.ByteBpe.load(tokenizer_folder)
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens)
    return coded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = fill_middle.fill_in_middle(docs)
    original = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original, 256).alias("restored_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most, relative to apart."""
    return phrases.collocations(read_table(spark, folder, "documents"))
