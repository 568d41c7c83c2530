"""Near-duplicate passages shared by different documents, found with compact windows.

Two passages of ``PASSAGE`` words that share ``SIMILARITY`` of their shingles differ in one place
at most, so they have ``SAME`` words in a row in common; longer ones have more. Every run of
``RUN`` words is hashed. All stretches of a text around the same smallest hash form one compact
window, and those wide enough for ``SAME`` words give their centre as a signature. So documents
that share a passage always share a signature in it.

Of the places with one signature, each is linked to the first one. As that may be a text which holds
only a part of the passage, each is also linked to the first place with the same ``CLEAR`` words
from the signature on, or from ``BEFORE`` words before it. One of these two lies within any ``PASSAGE``
words that two texts share, and whoever shares ``CLEAR`` words is alike enough. So every exact
copy of a passage is linked to another one. For edited copies, the smallest shingle hashes on
either side of the signature do the same, in most cases. A passage found in very many
documents gives as many links, not all pairs. Verification then reports the longest stretches around the
links that have passage length and share at least ``SIMILARITY`` of their shingles.

Null texts and texts shorter than a passage share nothing, and neither do rows with null ids.
Passages that repeat only within one document are not reported. One that a document shares and
repeats is linked from each of its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import in_parts, stage

SHINGLE_WORDS = 5
PASSAGE = 50
SIMILARITY = 0.8
# Words in a row that alike passages have in common, and words hashed together for a signature.
SAME, RUN = 24, 16
# Words in a row that make two passages alike whatever surrounds them, and where they may start before a signature.
CLEAR, BEFORE = 45, 4
# Shingles on either side of a signature whose smallest hash stands for its surroundings.
AROUND = 16
# Shingles around linked places in which a passage may go on without a signature of its own.
MARGIN = 40
# Words whose windows are worked out at a time: few enough to stay in a processor's cache.
CACHED_WORDS = 40_000
# Shingles sent on at a time.
BATCH_WORDS = 300_000
# Links verified at a time.
VERIFIED = 512
RESULT = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()),
                    ("other_id", pa.int64()), ("other_first_word", pa.int32()), ("similarity", pa.float64())])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE = "struct<doc_id:bigint,first:int,last:int>"
WINDOW = "signature long, clear long, near long, doc_id long, place int"


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word, lower-cased."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64)


def shingle_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for every run of ``SHINGLE_WORDS`` words, lower-cased."""
    words = word_hashes(text)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        out = out * FACTOR + words[k:k + count]
    return out


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0xD6E8FEB86659FD93 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
    return (values ^ (values >> np.uint64(29))) | np.uint64(1)


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, left and right end of every compact window at least ``width`` wide.

    A zero in ``hashes`` separates texts. Of equal hashes, the first counts as the smallest.
    """
    none = np.empty(0, np.int64)
    if len(hashes) < width:
        return none, none, none
    lows = [hashes]  # lows[k][i]: the smallest of the 2^k hashes from i on
    while len(lows[-1]) > 1 << (len(lows) - 1) and lows[-1].any():
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    # The centre of a wide window is the smallest of a little over half that width, to its left or right.
    reach = width // 2 + 1
    level = reach.bit_length() - 1
    if level >= len(lows):
        return none, none, none
    smallest = np.minimum(lows[level][:len(hashes) - reach + 1], lows[level][reach - (1 << level):])
    central = np.zeros(len(hashes), bool)
    central[:len(smallest)] = hashes[:len(smallest)] == smallest
    central[reach - 1:] |= hashes[reach - 1:] == smallest
    centre = np.flatnonzero(central & (hashes > 0))
    own = hashes[centre]
    left, right = centre.copy(), centre + 1
    for k in range(len(lows) - 1, -1, -1):
        start = left - (1 << k)
        left = np.where((start >= 0) & (lows[k][np.maximum(start, 0)] > own), start, left)
        fits = right < len(lows[k])
        right = np.where(fits & (lows[k][np.minimum(right, len(lows[k]) - 1)] >= own), right + (1 << k), right)
    wide = right - left >= width
    return centre[wide], left[wide], right[wide] - 1


def _thinned(hashes: np.ndarray, centre: np.ndarray, width: int) -> np.ndarray:
    """The centres without most of those that repeat at once, as in a row of one word.

    Of such a row, the first centre stays, and one in every ``width`` places counted from its end.
    """
    new = np.r_[True, (np.diff(hashes[centre]) != 0) | (np.diff(centre) >= width)][:len(centre)]
    row = np.cumsum(new) - 1
    ends = centre[np.r_[np.flatnonzero(new)[1:], len(centre)] - 1] if len(centre) else centre
    part = (ends[row] - centre) // width
    return centre[new | (np.diff(part, prepend=-1) != 0)]


def _windows(ids: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Rows of ``WINDOW`` for a batch of texts, given as word hashes.

    ``clear`` and ``near`` each hold two 32-bit hashes of what surrounds the signature; 0 stands for none.
    """
    gap = np.zeros(CLEAR, np.uint64)
    flat = np.concatenate([gap, *(part for t in texts for part in (t, gap))])
    lengths = np.array([len(t) for t in texts])
    starts = CLEAR + np.cumsum(lengths + CLEAR) - lengths - CLEAR
    left = np.r_[np.zeros(CLEAR, np.int64), np.repeat(starts + lengths, lengths + CLEAR)] - np.arange(len(flat))
    power = np.cumprod(np.full(len(flat), FACTOR))
    sums = np.r_[np.uint64(0), np.cumsum(flat * np.cumprod(np.full(len(flat), np.uint64(pow(int(FACTOR), -1, 1 << 64)))))]

    def runs(at, size: int, seed: int) -> np.ndarray:
        """The hash of ``size`` words from each place on, 0 where the text ends before."""
        ends = np.minimum(at + size, len(flat))
        return np.where(left[at] >= size, _mixed((sums[ends] - sums[at]) * power[at], seed), np.uint64(0))

    every = np.arange(len(flat))
    signature = runs(every, RUN, 1)
    place = _thinned(signature, compact_windows(signature, SAME - RUN + 1)[0], SAME - RUN + 1)
    clear = [runs(place, CLEAR, 2), runs(place - BEFORE, CLEAR, 2)]
    lowest = runs(every, SHINGLE_WORDS, 3) - np.uint64(1)  # none becomes the highest
    for k in range(AROUND.bit_length() - 1):
        lowest = np.minimum(lowest, np.r_[lowest[1 << k:], lowest[:1 << k]])
    near = [lowest[place + RUN - SHINGLE_WORDS + 1], lowest[place - AROUND]]
    half = np.uint64(32)
    text = np.searchsorted(starts, place, "right") - 1
    return np.stack([signature[place].view(np.int64), *((a >> half << half | b >> half).view(np.int64) for a, b in (clear, near)),
                     ids[text], place - starts[text]])


def _shared_windows(docs: DataFrame) -> DataFrame:
    """Rows of ``WINDOW`` for the signatures that several documents share, and a few others."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts, start, waiting = [], 0, 0
            for i, text in enumerate(batch["text"], 1):
                texts.append(word_hashes(text.as_py()))
                waiting += len(texts[-1])
                if i == len(ids) or waiting >= CACHED_WORDS:
                    yield _batch(_windows(ids[start:i], texts))
                    texts, start, waiting = [], i, 0

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = np.empty((5, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
            sizes = np.diff(np.r_[starts, rows.shape[1]])
            half = rows[1] >> 32, rows[1] & 0xFFFFFFFF
            several, *unlike = (np.minimum.reduceat(c, starts) != np.maximum.reduceat(c, starts) for c in (rows[3], *half))
            # Where all go on alike, any of them will do as the first.
            alike = ~unlike[0] & (half[0][starts] != 0) | ~unlike[1] & (half[1][starts] != 0)
            # The first signature may have come before, and the last one may go on: its last row waits for the next.
            several[0] |= known
            several[-1] |= sizes[-1] > 1
            alike[[0, -1]] = False
            rows[1:3, np.repeat(alike, sizes)] = 0
            kept = np.repeat(several, sizes)
            yield _batch(rows[:, :-1][:, kept[:-1]])
            last, known = rows[:, -1:], several[-1]
        if known:
            yield _batch(last)

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(find, WINDOW).repartition("signature").sortWithinPartitions("signature").mapInArrow(shared, WINDOW)


def _batch(columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns[:4]), pa.array(columns[4].astype(np.int32))],
                                      [field.split()[0] for field in WINDOW.split(", ")])


def _links(windows: DataFrame) -> DataFrame:
    """Places with equal text in different documents: (``doc_id``, ``place``, ``other_id``, ``other_place``)."""
    def key(number: int, part: Column) -> Column:
        return F.when(part != 0, F.xxhash64("signature", F.lit(number), part))

    high, low = (lambda name: F.shiftrightunsigned(name, 32)), (lambda name: F.col(name).bitwiseAND(0xFFFFFFFF))
    keys = F.array("signature", key(1, high("clear")), key(2, low("clear")), key(3, high("near")), key(4, low("near")))
    places = windows.select(F.explode(keys).alias("key"), F.struct("doc_id", "place").alias("own")).where("key is not null")
    ends = places.groupBy("key").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first.doc_id != last.doc_id")
    # The document that comes first is linked to the last one from all places but its first, which others are linked to.
    other = F.when(F.col("own.doc_id") == F.col("first.doc_id"), F.col("last")).otherwise(F.col("first"))
    return places.join(ends, "key").where("own != first").select("own.*", other.alias("other")).select(
        "doc_id", "place", F.col("other.doc_id").alias("other_id"), F.col("other.place").alias("other_place")).distinct()


def _merged(links: DataFrame) -> DataFrame:
    """Links of two documents joined where they follow one another, with a margin around them."""
    apart = F.floor((F.col("other_place") - F.col("place")) / (2 * MARGIN))
    pair = Window.partitionBy("doc_id", "other_id", "apart").orderBy("place", "other_place")
    new = F.col("place") - F.lag("place").over(pair) > 2 * MARGIN
    # The same margin on both sides keeps equal places of repeated words opposite one another.
    margin = F.least(F.lit(MARGIN), F.min("place"), F.min("other_place"))
    first, last = (lambda name: F.min(name) - margin), (lambda name: F.max(name) + RUN - SHINGLE_WORDS + MARGIN)
    return (links.withColumn("apart", apart).withColumn("new", F.coalesce(new, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("new").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "other_id", "apart", "part")
            .agg(first("place").alias("first"), last("place").alias("last"),
                 first("other_place").alias("other_first"), last("other_place").alias("other_last"))
            .select("doc_id", "first", "last", "other_id", "other_first", "other_last"))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of several runs, one after the other, and the number of the run that each belongs to."""
    run = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(run)) + (starts - np.cumsum(lengths) + lengths)[run], run


def _partners(a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """Blocks of shingles that pairs of sequences share in a row: (pair, start in a, end in a, start in b).

    A shingle that the other sequence holds several times is matched with the one nearest to its own place.
    """
    (ours, ours_in), (theirs, theirs_in) = (_spread(np.zeros_like(n), n) for n in (a_lengths, b_lengths))
    values, code = np.unique(theirs_in << 32 | b, return_inverse=True)
    keys = ours_in << 32 | a
    wanted = np.searchsorted(values, keys)
    shared = np.flatnonzero(np.r_[values, -1][wanted] == keys)
    if not len(shared):
        return np.empty((4, 0), np.int64)
    pair, place, wanted = ours_in[shared], ours[shared], wanted[shared]
    size = max(a_lengths.max(), b_lengths.max()) + 1
    spots = np.sort(code * size + theirs)
    after = np.searchsorted(spots, wanted * size + place)
    near = np.stack([spots[np.maximum(after - 1, 0)], spots[np.minimum(after, len(spots) - 1)]])
    away = np.where(near // size == wanted, np.abs(near % size - place), size)
    to = np.where(away[0] <= away[1], near[0], near[1]) % size
    new = np.r_[True, (np.diff(pair) != 0) | (np.diff(place) != 1) | (np.diff(to) != 1)]
    starts = np.flatnonzero(new)
    return np.stack([pair[starts], place[starts], place[starts] + np.diff(np.r_[starts, len(new)]), to[starts]])


def _segments(blocks: np.ndarray, least: float, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that may belong to alike stretches, and the number of the segment of each.

    No stretch reaches over a gap that is too long for all that is shared around it.
    """
    segment = blocks[0]
    while blocks.shape[1]:
        total = np.bincount(segment, blocks[2] - blocks[1])[segment]
        kept = total >= least
        blocks, segment, total = blocks[:, kept], segment[kept], total[kept]
        apart = np.diff(segment) != 0
        wide = blocks[1, 1:] - blocks[2, :-1] > total[1:] * (1 - similarity) / similarity
        segment = np.r_[0, np.cumsum(apart | wide)][:len(segment)]
        if not (wide & ~apart).any():
            break
    return blocks, segment


def _longest_stretch(a: np.ndarray, b: np.ndarray, blocks: np.ndarray, low: int, high: int,
                     width: int, similarity: float) -> tuple[int, int, int, float] | None:
    """The longest stretch between ``low`` and ``high`` of ``a`` that is alike to one in ``b``: (start, end, start in b, similarity).

    It starts and ends with shared blocks, as a whole block never makes a stretch less alike, and
    takes in places next to it only where it would be shorter than ``width``. Text that stands
    elsewhere in ``b`` would stretch the other side, so blocks far from their own place are left out in turn.
    """
    best, longest, seen = None, width - 1, -1
    for reach in (max(len(a), len(b)), width, SHINGLE_WORDS):
        _, start, end, to = blocks[:, np.abs(blocks[3] - blocks[1]) <= reach]
        if len(start) == seen:
            continue
        seen = len(start)
        ahead = np.cumsum((end - start)[::-1])[::-1]
        for i in range(len(start)):
            if max(end[-1] - start[i], width) <= longest or ahead[i] < similarity * max(width, longest + 1):
                break
            first, last = np.minimum.accumulate(to[i:]), np.maximum.accumulate(to[i:] + end[i:] - start[i:])
            common = np.minimum(np.cumsum(end[i:] - start[i:]), last - first)
            either = np.maximum(end[i:] - start[i], width) + np.maximum(last - first, width) - common
            for j in np.flatnonzero(common >= similarity * either)[::-1]:
                if max(end[i + j] - start[i], width) <= longest:
                    break
                till, other_till = min(max(end[i + j], start[i] + width), high), min(max(last[j], first[j] + width), len(b))
                since, other_since = max(low, min(start[i], till - width)), max(0, min(first[j], other_till - width))
                one, other = set(a[since:till].tolist()), set(b[other_since:other_till].tolist())
                share = len(one & other) / len(one | other)
                if share >= similarity:
                    best, longest = (since, till, other_since, share), till - since
                    break
    return best


def similar_stretches(a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray,
                      width: int, similarity: float) -> np.ndarray:
    """Rows of (pair, start in a, end in a, start in b, similarity): stretches that pairs of shingle sequences share.

    ``a`` and ``b`` hold the sequences of all pairs one after the other, as unsigned 32-bit values.
    Of each pair, the longest stretch is taken first, and then what is left on either side of it.
    """
    # Two stretches of this width are alike only if they share so many places.
    least = 2 * width * similarity / (1 + similarity) - 1e-6
    blocks, segment = _segments(_partners(a, a_lengths, b, b_lengths), least, similarity)
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    cuts = np.r_[np.flatnonzero(np.diff(segment, prepend=-1)), len(segment)]
    found = []
    for since, till in zip(cuts, cuts[1:]):
        pair = blocks[0, since]
        ours, theirs = (x[end - n:end] for x, end, n in ((a, a_ends[pair], a_lengths[pair]), (b, b_ends[pair], b_lengths[pair])))
        if len(theirs) < width:
            continue
        low = blocks[2, since - 1] if since and blocks[0, since - 1] == pair else 0
        high = blocks[1, till] if till < len(segment) and blocks[0, till] == pair else len(ours)
        ahead = [(low, high, blocks[:, since:till])]
        while ahead:
            low, high, some = ahead.pop()
            if high - low < width or (some[2] - some[1]).sum() < least:
                continue
            best = _longest_stretch(ours, theirs, some, low, high, width, similarity)
            if best:
                found.append((pair, *best))
                for start, end in ((low, best[0]), (best[1], high)):
                    kept = some[:, (some[1] < end) & (some[2] > start)]
                    cut = np.maximum(start - kept[1], 0)
                    ahead.append((start, end, np.stack([kept[0], kept[1] + cut, np.minimum(kept[2], end), kept[3] + cut])))
    return np.array(found, float).reshape(-1, 5).T


def _shingles_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingles, as 32-bit hashes, of both passages of every pair.

    A document's own passages (``doc_id``, ``first``, ``last``) carry the one they are paired with in
    ``other``. Those that others are paired with are listed once, without ``other``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 64):
            texts = [shingle_hashes(text.as_py()).astype(np.uint32).view(np.int32) for text in batch["text"]]
            sizes = np.array([len(t) for t in texts])
            flat, spans = np.concatenate(texts), batch["spans"].flatten()
            text = np.repeat(np.arange(len(texts)), batch["spans"].value_lengths().to_numpy())
            first, last = (spans.field(name).to_numpy() for name in ("first", "last"))
            # Rows that share an id may be shorter than the text in which a passage was found.
            lengths = np.maximum(0, np.minimum(last + 1, sizes[text]) - first)
            starts = (np.cumsum(sizes) - sizes)[text] + first
            for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_WORDS)) + 1):
                ends = np.r_[0, np.cumsum(lengths[part])].astype(np.int32)
                shingles = pa.ListArray.from_arrays(ends, flat[_spread(starts[part], lengths[part])[0]])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text[part])), pa.array(first[part]), pa.array(last[part]),
                                                  spans.field("other").take(pa.array(part)), shingles],
                                                 ["doc_id", "first", "last", "other", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    other = F.struct(F.col("other_id").alias("doc_id"), F.col("other_first").alias("first"), F.col("other_last").alias("last"))
    own = pairs.select("doc_id", F.struct("first", "last", other.alias("other")).alias("span"))
    paired = pairs.select(other.alias("key")).distinct().select(
        "key.doc_id", F.struct("key.first", "key.last", F.lit(None).cast(PLACE).alias("other")).alias("span"))
    # One row per document, so that each text is hashed once. A document has few pairs of its own for each window.
    wanted = own.unionByName(paired).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(wanted, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id long, first int, last int, other {PLACE}, shingles array<int>")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, similarity: float, job: str) -> DataFrame:
    """The passages that pairs really share, in the columns of ``RESULT``."""
    shingles = stage(_shingles_of(docs, pairs), job)
    paired = shingles.where("other is null").select(F.struct("doc_id", "first", "last").alias("other"), F.col("shingles").alias("b"))
    both = shingles.where("other is not null").withColumnRenamed("shingles", "a").join(paired, "other")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, VERIFIED):
            (a, a_lengths), (b, b_lengths) = (
                (c.flatten().to_numpy().view(np.uint32).astype(np.int64), c.value_lengths().to_numpy().astype(np.int64))
                for c in (batch["a"], batch["b"]))
            pair, start, end, at, share = similar_stretches(a, a_lengths, b, b_lengths, width, similarity)
            doc_id, first, other_id, other_first = (c.to_numpy()[pair.astype(int)] for c in batch.columns[:4])
            columns = [doc_id, first + start, end - start + SHINGLE_WORDS - 1, other_id, other_first + at, share]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, RESULT.types)], schema=RESULT)

    return both.select("doc_id", "first", F.col("other.doc_id").alias("other_id"), F.col("other.first").alias("other_first"), "a", "b").mapInArrow(
        verify, "doc_id long, first_word int, n_words int, other_id long, other_first_word int, similarity double").distinct()


def shared_passages(docs: DataFrame, passage: int = PASSAGE, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``passage`` words that a document shares with another one.

    Returns ``doc_id``, ``first_word``, ``n_words``, ``other_id``, ``other_first_word`` and ``similarity``.
    Of several documents with one passage, each is listed with a document that has it too. A passage
    that either document repeats is listed for each of its places. With a shorter ``passage`` or less
    ``similarity``, those that share no ``SAME`` words in a row may be missed.
    """
    pairs = stage(_merged(_links(stage(_shared_windows(docs), "passages_windows"))), "passages_pairs")
    return _verified(docs, pairs, passage - SHINGLE_WORDS + 1, similarity, "passages_shingles")
