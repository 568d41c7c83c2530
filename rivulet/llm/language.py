"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from its beginning and end, its letter triples,
and itself as a lexicon entry. Learned transition scores say how readily one
language follows another, so that in text that switches languages a word is read in the
light of its neighbours. Forward-backward turns both into a probability per word and
language. A text's language is the one with the largest share of its words.

Whole texts are read, in chains of ``CHAIN`` words. Null texts and texts without a letter are
``und`` with score 0. Only the text has an influence on a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Remembered, chosen, in_parts

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
CHAIN = 128
BUCKETS = 1 << 17
# Documents fetched to learn from, about, and chains taken from each at most.
SAMPLE = 2_000
SAMPLE_CHAINS = 3
EPOCHS = 15
# Words scored at a time, and distinct words remembered with their scores.
BATCH_WORDS = 400_000
ROOM = 400_000


@lru_cache(1 << 17)
def bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % BUCKETS


def word_features(word: str) -> list[int]:
    """Hashed features of a word: the word itself, its beginning and end, its letter triples."""
    edged = f"<{word}>"
    return [xxhash.xxh32_intdigest(edged) % BUCKETS, bucket(edged[:4] + "-"), bucket("-" + edged[-4:]),
            *map(bucket, map("".join, zip(edged, edged[1:], edged[2:])))]


def chains(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut a text's word numbers into rows of ``CHAIN``, padded with -1, and their lengths."""
    rows = -(-len(words) // CHAIN)
    table = np.full(rows * CHAIN, -1, np.int64)
    table[:len(words)] = words
    lengths = np.full(rows, CHAIN)
    lengths[-1:] -= rows * CHAIN - len(words)
    return table.reshape(rows, CHAIN), lengths


def forward_backward(emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (chain, position, label), and the expected count of each label pair.

    ``emission`` holds log scores of the same shape, ``transition`` log scores of (from, to).
    """
    local = np.exp(emission - emission.max(axis=2, keepdims=True))
    move = np.exp(transition - transition.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        step = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(local.shape[1] - 2, -1, -1):
        inside = (t + 1 < lengths)[:, None]
        later = local[:, t + 1] * behind[:, t + 1]
        step = later @ move.T
        behind[:, t] = np.where(inside, step / step.sum(axis=1, keepdims=True), 1)
        share = inside / (ahead[:, t] * step).sum(axis=1, keepdims=True)
        pairs += ((ahead[:, t] * share).T @ later) * move
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    both[np.arange(both.shape[1]) >= lengths[:, None]] = 0
    return both, pairs


@dataclass
class LanguageModel:
    """``weights`` by hashed feature and language, ``transition`` by language pair."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(cls, samples: list[tuple[str, list[str]]], epochs: int = EPOCHS, rate: float = 0.3, seed: int = 3) -> LanguageModel:
        """Fit to (language, words) pairs of at most ``CHAIN`` words by gradient steps on the likelihood.

        A fifth of the chains end in another sample's words, to learn how languages switch.
        """
        languages = sorted({language for language, words in samples if words})
        samples = [s for s in samples if s[1]]
        size = len(languages)
        model = cls(languages, np.zeros((BUCKETS, size)), np.zeros((size, size)))
        if size < 2:
            return model
        numbers: dict[str, int] = {}
        table = np.concatenate([chains(np.array([numbers.setdefault(w, len(numbers)) for w in words[:CHAIN]]))[0]
                                for _, words in samples])
        gold = np.repeat([[languages.index(language)] for language, _ in samples], CHAIN, axis=1)
        rng = np.random.default_rng(seed)
        mixed = np.flatnonzero(rng.random(len(table)) < 0.2)
        other = rng.integers(0, len(table), len(mixed))
        half = CHAIN // 2
        full = (table[mixed, half - 1] >= 0) & (table[other, half - 1] >= 0)
        tails = table[other[full], :half].copy(), gold[other[full], :half].copy()
        table[mixed[full], half:], gold[mixed[full], half:] = tails
        used = table >= 0
        lengths = used.sum(axis=1)
        features = [word_features(w) for w in numbers]
        owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
        flat = np.concatenate(features).astype(np.int64)
        target = np.eye(size)[gold] * used[..., None]
        wanted = sum(target[:, t].T @ target[:, t + 1] for t in range(CHAIN - 1))
        seen, seen_moves = np.full_like(model.weights, 1e-3), np.full_like(model.transition, 1e-3)
        for _ in range(epochs):
            scores = np.stack([np.bincount(owner, model.weights[flat, k], len(features)) for k in range(size)], axis=1)
            found, pairs = forward_backward(scores[table] * used[..., None], lengths, model.transition)
            missing = (target - found)[used] / len(table)
            by_word = np.stack([np.bincount(table[used], m, len(features)) for m in missing.T], axis=1)
            step = np.stack([np.bincount(flat, by_word[owner, k], BUCKETS) for k in range(size)], axis=1) - 1e-5 * model.weights
            moves = (wanted - pairs) / len(table)
            seen += step ** 2
            seen_moves += moves ** 2
            model.weights += rate * step / np.sqrt(seen)
            model.transition += rate * moves / np.sqrt(seen_moves)
        return model


class Reader:
    """Predicts with a model, remembering the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.numbers = Remembered(self._number, 1 << 62)
        self.count = 0
        self.features: list[int] = []
        self.starts: list[int] = []

    def _number(self, chunk: str) -> int:
        """The row that will hold the scores of a blank-separated word; -1 when it has no letter."""
        words = [chunk] if chunk.isalpha() else WORD.findall(chunk)
        if not words:
            return -1
        self.starts.append(len(self.features))
        for word in words:
            self.features += word_features(word)
        self.count += 1
        return self.count - 1

    def _score_new(self) -> None:
        """Work out the scores of all words met since the last call."""
        if self.starts:
            new = np.add.reduceat(self.model.weights[self.features], self.starts, axis=0)
            self.scores = np.concatenate([self.scores, new.astype(np.float32)])
            self.features, self.starts = [], []

    def read(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text, and the share of its words that are in it."""
        out: list[tuple[str, float]] = []
        numbers: list[np.ndarray] = []
        for text in texts:
            found = np.fromiter(map(self.numbers.__getitem__, text.lower().split()), np.int64)
            numbers.append(found[found >= 0])
            if sum(map(len, numbers)) >= BATCH_WORDS:
                out += self._label(numbers)
                numbers = []
        return out + self._label(numbers)

    def _label(self, texts: list[np.ndarray]) -> list[tuple[str, float]]:
        self._score_new()
        languages = self.model.languages
        total = np.zeros((len(texts), len(languages)))
        cut = [chains(t) for t in texts]
        if languages and any(len(t) for t in texts):
            owner = np.repeat(np.arange(len(texts)), [len(c[1]) for c in cut])
            table, lengths = np.concatenate([c[0] for c in cut]), np.concatenate([c[1] for c in cut])
            for start in range(0, len(table), BATCH_WORDS // CHAIN):
                part = slice(start, start + BATCH_WORDS // CHAIN)
                found, _ = forward_backward(self.scores[table[part]] * (table[part] >= 0)[..., None], lengths[part], self.model.transition)
                np.add.at(total, owner[part], found.sum(axis=1))
        if self.count > ROOM:
            self.numbers.clear()
            self.scores, self.count = self.scores[:0], 0
        return [(languages[row.argmax()], float(min(1, row.max() / row.sum()))) if row.any() else (UNKNOWN, 0.0) for row in total]


def sampled(docs: DataFrame, sample: int, seed: int) -> DataFrame:
    """``lang`` and ``text`` of about ``sample`` documents that have both.

    They are chosen by a hash of id and text, so that the copies of a common text aren't all in together.
    """
    usable = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = min(1.0, sample / max(1, usable.count()))
    return usable.where(chosen(share, F.col("doc_id"), F.col("text"), F.lit(seed))).select("lang", "text")


def fit_language(docs: DataFrame, sample: int = SAMPLE, seed: int = 11) -> LanguageModel:
    """Fit to ``text`` and ``lang`` of about ``sample`` documents, chosen by a hash of their id and text.

    Rows without a language or text are not used. A document gives up to ``SAMPLE_CHAINS`` chains,
    evenly spread over its text, so that what reaches the driver is bounded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = []
            for text, language in zip(batch["text"], batch["lang"]):
                words = WORD.findall(text.as_py().lower())
                starts = range(0, len(words), CHAIN)
                found += [(language.as_py(), words[s:s + CHAIN]) for s in starts[::-(-len(starts) // SAMPLE_CHAINS) or 1]]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.list_(pa.string()))], ["lang", "words"])

    table = sampled(docs, sample, seed).mapInArrow(run, "lang string, words array<string>").toArrow()
    return LanguageModel.fit(list(zip(table["lang"].to_pylist(), table["words"].to_pylist())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in in_parts(batches):
            found = reader.read([t.as_py() or "" for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
