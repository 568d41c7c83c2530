"""Rearrange documents for fill-in-the-middle training, and put them back together.

A text is cut twice, into prefix, middle and suffix, and written with markers so that the middle
comes last. Cuts fall between units: a run of Latin letters, or any other single character.

Cuts are wanted in characters but made in UTF-8 bytes. Only characters of several bytes set the
two apart, so :class:`Offsets` records those alone, with the bytes they have in excess; between
them, converting is plain arithmetic.

How a text is cut follows from its id, so reruns agree. A null text counts as empty, a null id as an
empty one. Texts that are empty or hold a marker stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import in_parts

# What comes before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Percent of texts that are rearranged, and percent of those that have the suffix first.
REARRANGED, SWAPPED = 90, 20
FIELDS = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Offsets:
    """Converts between character and byte positions of a UTF-8 text.

    Holds one entry for each character of several bytes: where it starts, and the bytes in
    excess of one up to its end.
    """

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        self.excess = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
        self.chars_at = self.bytes_at - np.concatenate([[0], self.excess])[:len(self.excess)]

    def _excess_before(self, starts: np.ndarray, position: int) -> int:
        i = int(np.searchsorted(starts, position))
        return int(self.excess[i - 1]) if i else 0

    def to_chars(self, position: int) -> int:
        """The character position of a byte position at which a character starts or the text ends."""
        return position - self._excess_before(self.bytes_at, position)

    def to_bytes(self, position: int) -> int:
        """The byte position of a character position."""
        return position + self._excess_before(self.chars_at, position)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The byte positions at which units start: runs of Latin letters, and other single characters."""
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) & (data < 0x80)
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def draws(doc_id: object, seed: int) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that follow from an id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(digest[i:i + 8], 16) for i in range(0, 32, 8))


def rearrange(raw: bytes, doc_id: object, seed: int = 1, markers: tuple[str, str, str] = MARKERS,
              rearranged: int = REARRANGED, swapped: int = SWAPPED) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the output for one UTF-8 text."""
    data = np.frombuffer(raw, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    first, second, chance, order = draws(doc_id, seed)
    marks = [m.encode() for m in markers]
    if not raw or chance % 100 >= rearranged or any(m in raw for m in marks):
        return n, PLAIN, None, None, raw
    low, high = (int(starts[k]) if k < n else len(raw) for k in sorted((first % (n + 1), second % (n + 1))))
    offsets = Offsets(data)
    prefix_chars = offsets.to_chars(low)
    prefix, middle, suffix = (mark + part for mark, part in zip((marks[0], marks[2], marks[1]), (raw[:low], raw[low:high], raw[high:])))
    swap = order % 100 < swapped
    output = (suffix + prefix if swap else prefix + suffix) + middle
    return n, SUFFIX_FIRST if swap else PREFIX_FIRST, prefix_chars, offsets.to_chars(high) - prefix_chars, output


def fill_in_middle(docs: DataFrame, seed: int = 1, markers: tuple[str, str, str] = MARKERS,
                   rearranged: int = REARRANGED, swapped: int = SWAPPED) -> DataFrame:
    """The other columns of ``docs`` as ``row``, with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``plain`` (as it was; the two counts are null), ``psm`` (prefix, suffix, middle) or
    ``spm``. Every row of ``docs`` gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids = batch["doc_id"].to_pylist()
            texts = (t.as_buffer() if t.is_valid else None for t in batch["text"])
            found = [rearrange(t.to_pybytes() if t else b"", i, seed, markers, rearranged, swapped) for t, i in zip(texts, ids)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {FIELDS}")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text from a rearranged one: its parts, told apart by their markers, in reading order."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers))
    prefix = F.when(form == SUFFIX_FIRST, F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    suffix = F.when(form == SUFFIX_FIRST, F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
