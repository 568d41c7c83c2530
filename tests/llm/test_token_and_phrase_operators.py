"""Byte-level tokens, fill-in-the-middle texts and phrase mining against plain versions of the same rules.

All texts are made up for the tests.
"""

import os
import random
import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rivulet.llm import byte_bpe, fill_middle, phrases

SCHEMA = "doc_id long, text string, lang string, n int, row string, ids string"
PIECES = ["a", "the", " The", " ", "  ", "\n", "\t", "'re", "'s", "é", "ß", "1", "23", "՘", "\U00010940", "😀", "-", "===", ".", "ing",
          "x" * 9, "\x1c", "\xa0", "<P>", "<", "S>", "ab", "B c"]


def jumble(rng, parts):
    return "".join(rng.choice(PIECES) for _ in range(parts))


def texts():
    rng = random.Random(7)
    plain = [None, "", " ", "a", "ab" * 5000, "-" * 700, "<M> in a text", "one two\n" * 40, "é" * 90, "".join(map(chr, range(1, 800)))]
    return plain + [jumble(rng, rng.randrange(60)) for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 5 else i // 2 * 2, t, None, 1, "row", "ids") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.ByteBpe.load()


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokens.ranks, special_tokens={})


def packed(ids):
    return array("I", ids).tobytes()


def test_byte_tokens_equal_the_library(docs, empty, tokens, library):
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs.withColumn("original", F.col("text")), tokens), tokens)
    rows = coded.select("row.original", "ids", "decoded").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert bytes(row.ids) == packed(library.encode_ordinary(row.original or ""))
        assert bytes(row.decoded) == (row.original or "").encode()
    assert byte_bpe.encode_documents(empty, tokens).count() == 0


def test_every_character_is_split_as_in_the_library(tokens, library):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for text in ("".join(every[::7]), "a".join(every[3::11]), " ".join(every[5::13])):
        assert tokens.encode(text) == packed(library.encode_ordinary(text))


def test_edits_keep_the_tokens_exact(tokens, library):
    rng = random.Random(3)
    for _ in range(40):
        text = jumble(rng, 40)
        stored = tokens.stored(text)
        for _ in range(15):
            start = rng.choice([len(text), rng.randrange(len(text) + 1)])
            end = min(len(text), start + rng.choice([0, 0, 1, 4]))
            text, stored = tokens.edited(text, stored, start, end, jumble(rng, rng.randrange(3)))
            assert stored == tokens.stored(text)
            assert tokens.ids(stored) == packed(library.encode_ordinary(text))


def test_an_edit_encodes_only_what_is_near(tokens):
    text = "some words here " * 2000
    stored, asked = tokens.stored(text), []
    plain = tokens.last_tokens
    tokens.last_tokens = lambda piece, known=(): asked.append(len(piece)) or plain(piece, known)
    try:
        tokens.edited(text, stored, 16_000, 16_001, "new")
        tokens.edited(text, stored, len(text), len(text), " end")
    finally:
        del tokens.last_tokens
    assert sum(asked) < 100


def test_edits_of_a_table(docs, tokens, library):
    stored = byte_bpe.store_prefixes(docs, tokens)
    appended = stored.selectExpr("doc_id", "text", "prefixes", "int(null) AS start", "int(null) AS end", "' more' AS new")
    rows = byte_bpe.apply_edits(appended, tokens).collect()
    assert Counter(r.text for r in rows) == Counter((t or "") + " more" for t in texts())
    assert all(bytes(r.ids) == packed(library.encode_ordinary(r.text)) for r in rows)


def plain_rearranged(text, doc_id):
    """The rules of the rearrangement over a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or c % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_the_middle_equals_the_rules(docs, empty):
    made = fill_middle.fill_in_middle(docs.withColumn("original", F.col("text")))
    back = fill_middle.restored(F.col("output"), F.col("form")).alias("back")
    rows = made.select("row.original", "row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output", back).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_rearranged(r.original, r.doc_id)
        assert r.back == (r.original or "")
    assert fill_middle.fill_in_middle(empty).count() == 0


def test_other_markers_and_shares(docs):
    marks = ("[pre]", "[suf]", "[mid]")
    made = fill_middle.fill_in_middle(docs.withColumn("original", F.col("text")), 4, marks, 100, 50)
    rows = made.select("row.original", "form", fill_middle.restored(F.col("output"), F.col("form"), marks).alias("back")).collect()
    assert all(r.back == (r.original or "") and (r.form == "plain") == (not r.original) for r in rows)


def test_offsets_convert_both_ways():
    text = "aé漢😀 b" * 9
    offsets = fill_middle.Offsets(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        at = len(text[:i].encode())
        assert (offsets.to_bytes(i), offsets.to_chars(at)) == (at, i)


def plain_collocations(rows, support, top, longest=3, covered=50):
    """Count every phrase, then apply the rules one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        found = []
        for p, a in chosen.items():
            inside = [b for q, b in chosen.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= covered * a for b in inside):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


def phrase_rows(seed=5):
    rng = random.Random(seed)
    words = ["new", "York", "city", "the", "THE", "Éa", "éa", "of", "\x1c", "漢"]
    fixed = ["new york city hall", "on the other hand", "a a a a"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "])
                                                            for _ in range(rng.randrange(60)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", "only once"), ("en", "so long " * 3000), ("en", "...")]


@pytest.mark.parametrize("support, shards, sent", [(10, 4, True), (10, 9, False), (2, 1, True), (1, 4, True)])
def test_collocations_equal_full_counts(spark, monkeypatch, support, shards, sent):
    if not sent:
        monkeypatch.setattr(phrases, "SENT", -1)
    rows = phrase_rows()
    docs = spark.createDataFrame([(i, lang, t, 0, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, f int, words string")
    found = phrases.collocations(docs.repartition(7), support=support, top=40, shards=shards).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, support, 40))


def test_small_chunks_count_the_same(spark, monkeypatch):
    rows = phrase_rows(6)
    whole = phrases.Chunk("en", [(t or "").encode() for _, t in rows], 3)
    parts = [phrases.Chunk("en", [(t or "").encode()], 3) for _, t in rows]
    for length in (1, 2, 3):
        def count(chunk):
            start, counts, hashes = chunk.found[length - 1]
            return Counter({(chunk.text(s, length), h): c for s, c, h in zip(start.tolist(), counts.tolist(), hashes.tolist())})
        assert count(whole) == sum(map(count, parts), Counter())


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).count() == 0


def test_products_of_counts_may_pass_64_bits(spark):
    assert spark.sql("SELECT (1000000 * CAST(a AS DECIMAL(19,0)) * a) div (CAST(l AS DECIMAL(19,0)) * r) AS s FROM VALUES "
                     "(3000000000L, 5000000000L, 7000000000L) AS t(a, l, r)").first().s == 10**6 * 9 // 35
