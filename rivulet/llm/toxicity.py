"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. The factorization machine also gives every
term a small vector, and adds the products of the vectors of all terms that occur together:
an insult next to the name of a group can so weigh more than the two apart.

The model is fitted on a bounded sample of labelled documents, and then scores every whole
text. Terms are lower-cased words and their beginnings, hashed; those in few documents of the sample carry no
weight. A null or empty text has no terms and gets the model's base rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import boxed, chosen, in_parts, unboxed

TERM = regex.compile(r"\p{L}+")
BUCKETS = 1 << 22
# Lengths of the word beginnings that count as terms beside the word, so that inflected forms share them.
STEMS = (4, 5)
# Most labelled documents that are fetched to fit the model, about.
SAMPLE = 12_000
# Share of the sample's documents that a term must occur in.
COMMON = 0.001
# How many standard deviations a term must be away from an even spread over the labels.
EVIDENCE = 4.0
FACTORS = 4
EPOCHS = 20
THRESHOLD = 0.3


class Terms(dict):
    """Hashed terms by blank-separated word, worked out at a word's first use.

    With ``known``, a sorted array of hashed terms, the values are positions in that array,
    and other terms are left out. Holds at most ``room`` words of up to 40 characters at a time.
    """

    def __init__(self, known: np.ndarray | None = None, room: int = 200_000):
        super().__init__()
        self.known = None if known is None else {int(t): i for i, t in enumerate(known)}
        self.room = room

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        words = TERM.findall(chunk)
        terms = {xxhash.xxh32_intdigest(t) % BUCKETS for w in words for t in (w + ".", *(w[:n] for n in STEMS))}
        found = tuple(terms if self.known is None else (self.known[t] for t in terms if t in self.known))
        if len(chunk) <= 40:
            if len(self) >= self.room:
                self.clear()
            self[chunk] = found
        return found

    def of(self, text: str) -> np.ndarray:
        """The distinct terms of a text, in rising order."""
        chunks = set(text.lower().split())
        return np.array(sorted(set().union(*map(self.__getitem__, chunks))), np.int32)


@dataclass
class FactorizationMachine:
    """Logistic regression with pairwise interactions: ``bias + sum w_i + sum_{i<j} <v_i, v_j>``.

    ``terms`` holds the hashed terms that have weights. Documents are arrays of positions in it.
    A document's terms each count by one over the root of their number, so that a short text
    with one strong term is not outweighed by what long texts have many of.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """The probability of the label for each document."""
        rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        return 1 / (1 + np.exp(-self._margin(rows, np.concatenate([*docs, np.empty(0, np.int32)]), len(docs))[0]))

    def _margin(self, rows, columns, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        picked = self.factors[columns]
        sums = np.stack([np.bincount(rows, f, n) for f in picked.T], axis=1)
        squares = np.bincount(rows, (picked ** 2).sum(axis=1), n)
        scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
        margin = self.bias + scale * np.bincount(rows, self.weights[columns], n) + scale ** 2 * ((sums ** 2).sum(axis=1) - squares) / 2
        return np.clip(margin, -30, 30), sums, scale

    @classmethod
    def fit(cls, docs: list[np.ndarray], labels: np.ndarray, common: float = COMMON, evidence: float = EVIDENCE,
            epochs: int = EPOCHS, penalty: float = 3e-5, rate: float = 0.1, seed: int = 5) -> FactorizationMachine:
        """Fit to documents given as sorted arrays of hashed terms, by AdaGrad on small batches."""
        rng = np.random.default_rng(seed)
        rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        terms, columns, counts = np.unique(np.concatenate([*docs, np.empty(0, np.int32)]),
                                           return_inverse=True, return_counts=True)
        share = (labels.sum() + 1) / (len(labels) + 2)
        # How far a term's labelled documents are from what chance would give, in deviations.
        far = (np.bincount(columns, labels[rows], len(terms)) - counts * share) / np.sqrt(counts * share * (1 - share))
        chosen = (counts >= max(3, common * len(docs))) & (np.abs(far) >= evidence)
        kept = chosen[columns]
        rows, columns, terms = rows[kept], (np.cumsum(chosen) - 1)[columns[kept]], terms[chosen]
        model = cls(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                    rng.normal(0, 0.01, (len(terms), FACTORS)))
        ends = np.searchsorted(rows, np.arange(len(docs) + 1))
        seen = [1e-6, np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6)]
        for _ in range(epochs if len(terms) else 0):
            for batch in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 256)):
                own = np.concatenate([columns[ends[i]:ends[i + 1]] for i in batch])
                at = np.repeat(np.arange(len(batch)), ends[batch + 1] - ends[batch])
                margin, sums, scale = model._margin(at, own, len(batch))
                error = (1 / (1 + np.exp(-margin)) - labels[batch]) / len(batch)
                slope = (error * scale ** 2)[at, None] * (sums[at] - model.factors[own])
                steps = [error.sum(), np.bincount(own, (error * scale)[at], len(terms)) + penalty * model.weights,
                         np.stack([np.bincount(own, s, len(terms)) for s in slope.T], axis=1) + penalty * model.factors]
                for k, step in enumerate(steps):
                    seen[k] = seen[k] + step ** 2
                moves = [rate * step / np.sqrt(total) for step, total in zip(steps, seen)]
                model.bias -= float(moves[0])
                model.weights -= moves[1]
                model.factors -= moves[2]
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 11) -> FactorizationMachine:
    """Fit to the texts of ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``sample`` labelled documents are used, chosen by a hash of their id; rows without an
    id or a label are not. Only their hashed terms reach the driver.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = usable.where(chosen(min(1.0, sample / max(1, usable.count())), F.col("doc_id"), F.lit(seed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([terms.of(t.as_py() or "") for t in batch["text"]], pa.list_(pa.int32())), batch["toxic"]],
                ["terms", "toxic"])

    # The chosen labels are about `sample` rows of two numbers, so they may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))
    table = rows.mapInArrow(run, "terms array<int>, toxic double").toArrow()
    texts = table["terms"].combine_chunks()
    ends = texts.offsets.to_numpy()
    flat = texts.values.to_numpy()
    return FactorizationMachine.fit([flat[a:b] for a, b in zip(ends, ends[1:])], table["toxic"].to_numpy())


def _scored(rows: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``rows``, a table of one struct ``row`` with a ``text``, with ``score``. Each text makes the way to Python and back once."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(shared.value.terms)
        for batch in in_parts(batches):
            texts = pc.struct_field(batch["row"], "text")
            scores = shared.value.scores([terms.of(t.as_py() or "") for t in texts])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores)], ["row", "score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def score_toxicity(docs: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """``docs`` with a probability between 0 and 1 in ``column``, which replaces one of that name.

    Every row gets a score; a row's other columns have no influence on it.
    """
    columns = [c for c in docs.columns if c != column]
    scored = _scored(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")), model)
    return scored.select(*[F.col("row")[c].alias(c) for c in columns], F.col("score").alias(column))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    return unboxed(_scored(docs.select(boxed(docs).alias("row")), model).where(F.col("score") < threshold), docs.columns)
