"""Byte-pair encoding and decoding as streams, with memory that doesn't grow with the text.

The encoder reads a word's symbols from left to right. Whether two symbols merge can depend
on what follows, but only so far: the merge list itself tells how many symbols ahead can
matter (:func:`sufficient_lookahead`). A token that ends further back than that is final and
is emitted, and only the symbols after it stay in the buffer. The decoder turns token ids
into bytes and bytes into text step by step, holding back the bytes of an unfinished character.

The vocabulary is a tokenizers JSON file of the kind that splits text into words, lower-cases
them and marks their ends. Null and empty texts have no tokens.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.normalizers import Sequence as Steps
from tokenizers.pre_tokenizers import Split

from rivulet.llm.common import Remembered, in_parts

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Words that are remembered with their tokens.
ROOM = 250_000
# Python splits at these separators, which the vocabulary's pattern takes for signs.
SIGNS = regex.compile(r"[\x1c-\x1f]")
# Ranks after every other: the pair doesn't merge.
NO_MERGE = 1 << 62
# Token ids decoded at a time.
STEP = 8192
# Characters encoded at a time; a piece ends at the next blank.
PIECE = 65_536


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the rest take characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """How many symbols to the right can decide whether a token stands.

    ``merges`` lists (left, right, result) by rank; ``lengths`` has each token's symbols. A token
    is lost when a neighbour joins it in an earlier merge, or takes its last part before it
    is complete. For the neighbour to be there, the same holds of the neighbour, with merges
    of still lower rank. So one pass in rank order finds the longest such chain.
    """
    taken: dict[int, int] = {}  # reach to the right of merges that take a token as their left side
    built: dict[int, int] = {}  # reach that decides whether a token gets complete
    for left, right, result in merges:
        reach = max(built.get(right, 0), taken.get(right, 0))
        built[result] = max(built.get(result, 0), reach)
        taken[left] = max(taken.get(left, 0), lengths[right] + reach)
    return max([1, *taken.values(), *built.values()])


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.final = [vocabulary[s + WORD_END] for s in symbols]
        lengths = dict.fromkeys([*self.inner, *self.final], 1)
        merges = []
        for left, right in (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            a, b, c = vocabulary[left], vocabulary[right], vocabulary[left + right]
            lengths[c] = lengths[a] + lengths[b]
            merges.append((a, b, c))
        # By pair: rank and result in one number, so that the smallest is the next merge.
        self.merges = {a << 32 | b: rank << 32 | c for rank, (a, b, c) in enumerate(merges)}
        self.lengths = lengths
        self.lookahead = sufficient_lookahead(merges, lengths)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        # Unicode versions differ on marks and on characters that Python doesn't know. The vocabulary's own library decides.
        self.settled: set[str] = set()  # characters met that are neither
        self.library_form, self.library_words = Steps([NFC(), Lowercase()]), Split(Regex(split), "removed", invert=True)
        names = {i: t for t, i in chain(vocabulary.items(), self.special.items())}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.known = Remembered(self._chunk, ROOM)

    @classmethod
    def load(cls, folder: str | None = None, name: str = TOKENIZER_FILE) -> WordBpe:
        """Read ``name`` in ``folder``, by default the folder in the environment variable TOKENIZER_DIR."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return cls(json.load(file))

    def merged(self, tokens: list[int]) -> list[int]:
        """``tokens`` after every merge that applies, lowest rank first."""
        rank_of, tokens = self.merges.get, tokens.copy()
        ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in pairwise(tokens)]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            tokens[i] = token = best & 0xFFFFFFFF
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(tokens[i - 1] << 32 | token, NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(token << 32 | tokens[i + 1], NO_MERGE)
        return tokens

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of one word from its symbols, each as soon as nothing ahead can change it."""
        buffer: list[int] = []
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= 4 * self.lookahead:
                end = 0
                for token in self.merged(buffer):
                    if end + self.lengths[token] > len(buffer) - self.lookahead:
                        break
                    end += self.lengths[token]
                    yield token
                del buffer[:end]
        yield from self.merged(buffer)

    def _varies(self, text: str) -> bool:
        """Whether a text has characters that Unicode versions differ on."""
        new = set(text).difference(self.settled)
        varying = {c for c in new if unicodedata.category(c)[0] == "M" or unicodedata.category(c) == "Cn"}
        self.settled |= new - varying
        return bool(varying)

    def _split(self, chunk: str) -> Iterable[str]:
        """The words of a stretch of text."""
        if chunk.isalpha():
            return [chunk]
        if not chunk.isascii() and any(unicodedata.category(c) == "Cn" for c in chunk):
            return [word for word, _ in self.library_words.pre_tokenize_str(chunk)]
        return (match[0] for match in self.words.finditer(chunk))

    def _chunk(self, chunk: str) -> bytes:
        """The packed tokens of a stretch of text."""
        out = array("I")
        for word in self._split(chunk):
            raw = word.encode()
            if len(raw) > self.lookahead:
                out.extend(self.transduce(chain((self.inner[b] for b in raw[:-1]), (self.final[raw[-1]],))))
            else:
                symbols = [self.inner[b] for b in raw]
                symbols[-1] = self.final[raw[-1]]
                out.extend(self.merged(symbols))
        return out.tobytes()

    def _plain(self, text: str) -> bytes:
        """The packed tokens of a piece of text without special tokens."""
        if not text.isascii() and self._varies(text):
            text = self.library_form.normalize_str(text)
        else:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._chunk(text) if SIGNS.search(text) else b"".join(map(self.known.__getitem__, text.split()))

    def _pieces(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """The packed tokens of a part of a text, piece by piece. Nothing joins across a blank, so pieces end before one."""
        while start < end:
            stop = text.find(" ", start + PIECE, end)
            stop = end if stop < 0 else stop
            yield self._plain(text[start:stop])
            start = stop

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as little-endian unsigned 32-bit numbers."""
        out, start = bytearray(), 0
        for match in self.special_pattern.finditer(text):
            for packed in self._pieces(text, start, match.start()):
                out += packed
            out += array("I", [self.special[match[0]]]).tobytes()
            start = match.end()
        for packed in self._pieces(text, start, len(text)):
            out += packed
        return bytes(out)

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed token ids in parts: the tokens' names, a blank between every two."""
        ids = array("I", packed)
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), STEP):
            piece = b" ".join(map(self.names.__getitem__, ids[start:start + STEP]))
            yield machine.decode(b" " + piece if start else piece)
        yield machine.decode(b"", True)

    def readable(self, packed: bytes) -> Iterator[str]:
        """The words of packed token ids as text in parts: bytes joined again, a blank for every word end."""
        values = {ord(s): b for b, s in enumerate(byte_symbols())}
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in array("I", packed):
            name = self.names[token].decode()
            ends = name.endswith(WORD_END)
            raw = bytes(values[ord(c)] for c in name.removesuffix(WORD_END)) + b" " * ends
            yield machine.decode(raw)
        yield machine.decode(b"", True)


def encode_documents(docs: DataFrame, bpe: WordBpe) -> DataFrame:
    """``docs`` as ``row`` with ``ids``, the tokens of ``text`` as little-endian unsigned 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in in_parts(batches):
            ids = [encode(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(ids, pa.binary())], ["row", "ids"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids binary")


def code_documents(docs: DataFrame, bpe: WordBpe) -> DataFrame:
    """``docs`` as ``row`` with ``ids`` and ``decoded``, the text that they decode to, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 64):
            ids = [shared.value.encode(t.as_py() or "") for t in batch["text"]]
            texts = ["".join(shared.value.decode(i)) for i in ids]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                             ["row", "ids", "decoded"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded string")


def decode_documents(encoded: DataFrame, bpe: WordBpe) -> DataFrame:
    """Replace ``ids`` by ``ids`` and ``decoded``, their text as the tokenizers library decodes it."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = ["".join(shared.value.decode(i.as_py())) for i in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["ids"], pa.array(texts, pa.string())],
                                             ["row", "ids", "decoded"])

    return encoded.mapInArrow(run, f"row {encoded.schema['row'].dataType.simpleString()}, ids binary, decoded string")
