"""Token counts that follow edits without encoding whole texts again.

A document is cut at white space into leaves of about ``LEAF`` characters, each a few
pre-tokens with their number of tokens. A tree above the leaves sums characters and tokens.
An edit finds its leaves by descending the tree, encodes only those anew, together with the
next leaf when the edit took away the white space between them, and updates the sums on the
way up. No pre-token crosses white space, so the total always equals a full count.

Null texts count as empty. An edit with a null part, or no edits at all, changes nothing.
Positions beyond the end of the text mean its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bpe import WordBpe
from rivulet.llm.common import in_parts

LEAF = 256
TREE = "struct<characters:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,insert:string>>"


def cut(text: str, leaf: int = LEAF) -> list[str]:
    """``text`` in pieces that end after the first blank or line end behind ``leaf`` characters."""
    pieces, start = [], 0
    while start < len(text):
        ends = [e for e in (text.find(" ", start + leaf), text.find("\n", start + leaf)) if e >= 0]
        end = min(ends) + 1 if ends else len(text)
        pieces.append(text[start:end])
        start = end
    return pieces


class TokenTree:
    """Characters and tokens of a text's leaves, summed up in two complete binary trees."""

    def __init__(self, pieces: list[str], tokens: list[int], count: Iterable):
        self.pieces, self.count = pieces, count
        self.width = 1 << max(0, len(pieces) - 1).bit_length()
        self.characters = self._summed([len(p) for p in pieces])
        self.tokens = self._summed(tokens)
        self.encoded = 0

    def _summed(self, leaves: list[int]) -> list[int]:
        tree = [0] * self.width + leaves + [0] * (self.width - len(leaves))
        for node in range(self.width - 1, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position within it."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.characters[node] and self.characters[node + 1]:
                position -= self.characters[node]
                node += 1
        return node - self.width, position

    def _set(self, leaf: int, piece: str, tokens: int) -> None:
        self.pieces[leaf] = piece
        node = leaf + self.width
        more = len(piece) - self.characters[node], tokens - self.tokens[node]
        while node:
            self.characters[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def replace(self, start: int, end: int, insert: str) -> None:
        """Put ``insert`` in place of the characters from ``start`` up to ``end``."""
        size = self.characters[1]
        start = max(0, min(start, size))
        end = max(start, min(end, size))
        if not self.pieces:
            self.pieces.append("")
        first, offset = self.find(start)
        last, rest = self.find(end)
        piece = self.pieces[first][:offset] + insert + self.pieces[last][rest:]
        # The leaf must end in white space, or its last word may go on in the next one.
        while piece and piece[-1] not in " \n" and last + 1 < len(self.pieces):
            last += 1
            piece += self.pieces[last]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, piece, self.count(piece))
        self.encoded += len(piece)


def count_tokens(docs: DataFrame, bpe: WordBpe) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, the characters and tokens of each leaf of ``text``.

    Both replace columns of those names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in in_parts(batches):
            leaves = [cut(t.as_py() or "") for t in batch["text"]]
            tokens = [[len(encode(p)) // 4 for p in pieces] for pieces in leaves]
            tree = pa.StructArray.from_arrays([pa.array([[len(p) for p in pieces] for pieces in leaves], pa.list_(pa.int32())),
                                               pa.array(tokens, pa.list_(pa.int32()))], ["characters", "tokens"])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(map(sum, tokens), pa.int64()), tree],
                                             ["row", "text", "n_tokens", "tree"])

    columns = [c for c in docs.columns if c not in ("text", "n_tokens", "tree")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text")
    counted = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_tokens long, tree {TREE}")
    return counted.select(*[F.col("row")[c].alias(c) for c in columns], "text", "n_tokens", "tree")


def count_after_edits(counted: DataFrame, bpe: WordBpe) -> DataFrame:
    """Token counts after each document's ``edits``, an array of (``start``, ``end``, ``insert``).

    ``counted`` comes from :func:`count_tokens`. Edits apply one after the other, each to the text
    that the ones before it left. Returns ``doc_id``, ``n_tokens``, ``edited_tokens``, ``encoded_chars``
    (how much was encoded again) and the ``edited`` text.
    """
    shared = counted.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count(piece: str) -> int:
            return len(shared.value.encode(piece)) // 4

        for batch in in_parts(batches):
            tokens, encoded, texts = [], [], []
            for text, tree, edits in zip(batch["text"], batch["tree"], batch["edits"]):
                text, start, pieces = text.as_py() or "", 0, []
                tree = tree.as_py()
                for length in tree["characters"]:
                    pieces.append(text[start:start + length])
                    start += length
                state = TokenTree(pieces, tree["tokens"], count)
                for edit in edits.as_py() or []:
                    if edit and None not in edit.values():
                        state.replace(edit["start"], edit["end"], edit["insert"])
                tokens.append(state.tokens[1])
                encoded.append(state.encoded)
                texts.append("".join(state.pieces))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_tokens"], pa.array(tokens, pa.int64()), pa.array(encoded, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "edited"])

    rows = counted.select("doc_id", "text", "n_tokens", "tree", F.col("edits").cast(EDITS).alias("edits"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, edited_tokens long, "
                                "encoded_chars long, edited string")
