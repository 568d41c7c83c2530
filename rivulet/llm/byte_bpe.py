"""Byte-level byte-pair encoding that remembers how every prefix of the text ends.

A text is split into pieces by a pattern, and each piece is encoded alone. The encoding of a
piece's first ``i`` bytes ends with exactly one token: the one that fits after the encoding of the
bytes before it. So the last token of every prefix, found from left to right, holds the encodings
of all prefixes at once, and reading it from the end gives the tokens (:meth:`ByteBpe.last_tokens`).

What is stored for a text stays right for its unchanged beginning. Appending goes on where the
text ended, and an edit only re-encodes the pieces around it (:meth:`ByteBpe.edited`).

The vocabulary is a tiktoken rank file. Null and empty texts have no tokens; every byte has one, so
any text can be encoded and decodes to itself.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Remembered, in_parts

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that are remembered with their tokens.
ROOM = 250_000
# Bytes of a piece up to which only the prefixes that matter are worked out.
SHORT = 40
# Marks the first byte of a piece in stored last tokens.
START = 1 << 31
# A blank after white space.
GAP = regex.compile(r"\s ")
# Pieces before an edit that it can still change: the pattern looks at most two characters ahead.
AHEAD = 2


def characters_of(kind: str) -> set[str]:
    """The characters that tiktoken's pattern engine counts as ``kind``, such as ``\\p{L}``."""
    single = {bytes([b]): b for b in range(256)}
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return set(bytes(tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={})
                     .encode_ordinary(everything)).decode())


@lru_cache(1)
def newer_characters() -> str:
    """Letters and digits that the ``regex`` module knows from a later Unicode version than tiktoken's."""
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    newer = (set(regex.findall(kind, everything)) - characters_of(kind) for kind in (r"\p{L}", r"\p{N}"))
    return "".join(sorted(set().union(*newer)))


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as ranks by token bytes."""

    def __init__(self, ranks: dict[bytes, int], newer: str | None = None):
        self.ranks = ranks
        self.newer = newer_characters() if newer is None else newer
        self.unknown = frozenset(self.newer)
        self.names = [b""] * (max(ranks.values()) + 1)
        for name, rank in ranks.items():
            self.names[rank] = name
        self.lengths = [len(n) for n in self.names]
        # The lengths of the tokens with each two-byte ending, longest first.
        sizes = defaultdict(set)
        for name in ranks:
            sizes[name[-2:]].add(len(name))
        self.sizes = {ending: tuple(sorted({1, *found}, reverse=True)) for ending, found in sizes.items()}
        self.fits = lru_cache(1 << 19)(self._fits)
        self.lasts = Remembered(self._last, ROOM)
        self.words = regex.compile(PATTERN)
        # Characters that tiktoken doesn't know are signs to it, neither letters nor digits.
        newer_set = f"[{regex.escape(self.newer)}]" if self.newer else r"[^\s\S]"
        known = {kind: f"(?:(?!{newer_set}){kind})" for kind in (r"\p{L}", r"\p{N}")}
        signs = rf"(?:[^\s\p{{L}}\p{{N}}]|{newer_set})"
        self.strict_words = regex.compile(PATTERN.replace(r"[^\s\p{L}\p{N}]", signs).replace(r" ?\p{L}", " ?" + known[r"\p{L}"])
                                          .replace(r" ?\p{N}", " ?" + known[r"\p{N}"]))
        self.pieces = Remembered(self._piece, ROOM)
        # By what follows a blank.
        self.stretches = Remembered(self._after_blank, ROOM)

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.newer)

    @classmethod
    def load(cls, folder: str | None = None, name: str = RANK_FILE) -> ByteBpe:
        """Read ``name`` in ``folder``, by default the folder in the environment variable TOKENIZER_DIR."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``before`` and ``token`` side by side stay as they are; with ``before`` -1, ``token`` alone."""
        pair = (self.names[before] if before >= 0 else b"") + self.names[token]
        if before >= 0 and pair in self.ranks:
            return False
        parts = [pair[i:i + 1] for i in range(len(pair))]
        while len(parts) > 1:
            merges = [self.ranks.get(a + b, len(self.names)) for a, b in zip(parts, parts[1:])]
            best = min(merges)
            if best == len(self.names):
                break
            i = merges.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts] == ([before, token] if before >= 0 else [token])

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """The last token of each prefix of ``piece``; ``known`` has those of its first bytes already."""
        last, token_of, fits, sizes = [-1, *known], self.ranks.get, self.fits, self.sizes
        for end in range(len(last), len(piece) + 1):
            for size in sizes.get(piece[max(0, end - 2):end], (1,)):
                token = token_of(piece[end - size:end]) if size <= end else None
                if token is not None and fits(last[end - size], token):
                    last.append(token)
                    break
        return last[1:]

    def _last(self, prefix: bytes) -> int:
        """The last token of one prefix, from those of the few shorter ones that it depends on."""
        ranks = self.ranks
        for size in self.sizes.get(prefix[-2:], (1,)):
            if (end := prefix[-size:]) in ranks and size <= len(prefix):
                token = ranks[end]
                if self.fits(self.lasts[prefix[:-size]] if size < len(prefix) else -1, token):
                    return token
        raise ValueError("the vocabulary lacks a token for a single byte")

    def tokens(self, last: Sequence[int]) -> array:
        """The tokens of a piece from the last tokens of its prefixes."""
        out, end = array("I"), len(last)
        while end:
            out.append(last[end - 1])
            end -= self.lengths[last[end - 1]]
        out.reverse()
        return out

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        if raw in self.ranks:
            return array("I", [self.ranks[raw]]).tobytes()
        if len(raw) > SHORT:
            return self.tokens(self.last_tokens(raw)).tobytes()
        # Words share their beginnings, so prefixes are remembered across words.
        out, lasts, lengths = [], self.lasts, self.lengths
        while raw:
            token = lasts[raw]
            out.append(token)
            raw = raw[:-lengths[token]]
        return array("I", out[::-1]).tobytes()

    def pattern(self, text: str) -> regex.Pattern:
        """The pattern that splits ``text``: the plain one unless newer characters need care."""
        return self.words if text.isascii() or self.unknown.isdisjoint(text) else self.strict_words

    def _stretch(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern(text).findall(text)))

    def _after_blank(self, text: str) -> bytes:
        return self.pieces[" " + text] if text.isalpha() else self._stretch(" " + text)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as little-endian unsigned 32-bit numbers.

        A piece never goes on past a blank that follows a sign or letter, so the text may be cut
        there. Texts with wider gaps are split in one go.
        """
        if GAP.search(text):
            return self._stretch(text)
        first, *rest = text.split(" ")
        return self._stretch(first) + b"".join(map(self.stretches.__getitem__, rest))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.names.__getitem__, array("I", packed)))

    # ------------------------------------------------------------ stored prefixes

    def stored(self, text: str) -> bytes:
        """The last token of every prefix of every piece, packed; the first byte of each piece is marked."""
        return self.edited("", b"", 0, 0, text)[1]

    def edited(self, text: str, stored: bytes, start: int, end: int, new: str) -> tuple[str, bytes]:
        """``text`` with its characters from ``start`` to ``end`` replaced by ``new``, and its last tokens.

        Only pieces near the edit are split and encoded again. Of the first changed piece, the
        prefixes before the edit keep their tokens. Appending is an edit at the end.
        """
        old = np.frombuffer(stored, np.uint32)
        starts = np.flatnonzero(old & START)
        result = text[:start] + new + text[end:]
        changed, rest = len(text[:start].encode()), len(text[:end].encode())
        shift = len(new.encode()) - (rest - changed)
        first = max(0, int(np.searchsorted(starts, changed, "right")) - 1 - AHEAD)
        at = int(starts[first]) if len(starts) else 0
        out, position = [old[:at]], len(stored and text.encode()[:at].decode())
        # Piece starts behind the edit, where the old pieces may be taken up again.
        later = set((starts[starts >= rest] + shift).tolist())
        for match in self.pattern(result).finditer(result, position):
            if at in later and at >= rest + shift:
                out.append(old[at - shift:])
                break
            raw = match[0].encode()
            shared = 0
            if at < changed and old[at] & START:
                following = starts[np.searchsorted(starts, at, "right"):]
                shared = min(changed, int(following[0]) if len(following) else len(old), at + len(raw)) - at
            last = np.array(self.last_tokens(raw, (old[at:at + shared] & (START - 1)).tolist()), np.uint32)
            last[0] |= START
            out.append(last)
            at += len(raw)
        return result, np.concatenate(out).astype(np.uint32).tobytes()

    def ids(self, stored: bytes) -> bytes:
        """Packed token ids from stored last tokens."""
        last = np.frombuffer(stored, np.uint32)
        starts = np.flatnonzero(last & START).tolist()
        plain = array("I", (last & (START - 1)).astype(np.uint32).tobytes())
        return b"".join(self.tokens(plain[a:b]).tobytes() for a, b in zip(starts, [*starts[1:], len(plain)]))


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """The other columns of ``docs`` as ``row``, with ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in in_parts(batches):
            ids = pa.array([encode(t.as_py() or "") for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], ids], ["row", "ids"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``encoded`` (``row``, ``ids``) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            decoded = pa.array([shared.value.decode(i.as_py()) for i in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["ids"], decoded], ["row", "ids", "decoded"])

    return encoded.mapInArrow(run, f"row {encoded.schema['row'].dataType.simpleString()}, ids binary, decoded binary")


def store_prefixes(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``prefixes``, ready for :func:`apply_edits`. A null text counts as empty."""
    none = F.lit(None)
    edits = docs.select("doc_id", F.lit("").alias("text"), none.cast("binary").alias("prefixes"),
                        none.cast("int").alias("start"), none.cast("int").alias("end"), F.col("text").alias("new"))
    return apply_edits(edits, bpe).drop("ids")


def apply_edits(edits: DataFrame, bpe: ByteBpe) -> DataFrame:
    """The edited texts with their token ids, from stored texts joined with one edit each.

    ``edits`` has ``doc_id``, ``text``, ``prefixes``, and the edit: the characters from ``start`` to
    ``end`` give way to ``new``. A null ``start`` or ``end`` means the end of the text, so that a row
    with ``new`` alone appends. Returns ``doc_id``, ``text``, ``prefixes`` and ``ids``.
    """
    shared = edits.sparkSession.sparkContext.broadcast(bpe)
    names = ["doc_id", "text", "prefixes", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, stores = [], []
            for row in batch.select(["text", "prefixes", "start", "end", "new"]).to_pylist():
                text = row["text"] or ""
                start = len(text) if row["start"] is None else row["start"]
                end = len(text) if row["end"] is None else row["end"]
                text, store = shared.value.edited(text, row["prefixes"] or b"", start, max(start, end), row["new"] or "")
                texts.append(text)
                stores.append(store)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(stores, pa.binary()),
                                              pa.array(map(shared.value.ids, stores), pa.binary())], names)

    kind = edits.schema["doc_id"].dataType.simpleString()
    return edits.mapInArrow(run, f"doc_id {kind}, text string, prefixes binary, ids binary")
