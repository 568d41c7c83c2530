"""The text operators against brute force, on small tables with odd rows.

All texts are made up for the tests, as are the words that stand for insults and secrets.
"""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import bpe, common, exact, language, minhash, mixing, passages, secrets, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int, bucket int"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sor", "vel") for c in ("a", "es", "ing", "")]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def documents():
    """Copies, near copies, repeated rows, nulls, empty and long texts; three extra columns."""
    base = prose(1, 300)
    rows = [(1, base, "a"), (2, base.replace(" ", "\n "), "a"), (3, base + " end", "b"), (4, None, None), (5, "", "a"),
            (6, " \t\n", "b"), (7, "one", "c"), (7, "one", "c"), (None, "two words", None), (8, prose(2, 5000), "b"),
            (9, prose(3, 120) + " " + " ".join(base.split()[100:170]) + " " + prose(4, 90), "c"), (10, "x" * 3000, "c"), (11, "one", "a")]
    return [(i, t, "en", s, None if t is None else len(t), "digest", 1, 2) for i, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def words():
    return bpe.WordBpe.load()


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies(docs, empty):
    rows = exact.label_copies(docs, bitmaps=16).collect()
    groups = {}
    for doc_id, text, *_ in documents():
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    want = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2] or None, len(v)) for k, v in groups.items()}
    assert len(rows) == len(documents())
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in rows)
    assert sorted(r.text_sha256 for r in rows if r.kept) == sorted(want)
    left = exact.drop_copies(docs, bitmaps=16)
    assert left.columns == docs.columns and left.count() == len(want)
    assert exact.label_copies(empty, bitmaps=16).count() == exact.drop_copies(empty, bitmaps=16).count() == 0


def test_mix_meets_targets(docs, empty):
    mix = mixing.mix_sources(docs, block_words=16, shard_blocks=8)
    rows = mixing.taken_words(mix).collect()
    assert len(rows) == len(documents())
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
    again = mixing.taken_words(mixing.mix_sources(docs, block_words=16, shard_blocks=8)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    pieces = mixing.mixed_documents(docs, block_words=16, shard_blocks=8)
    assert pieces.columns == docs.columns
    assert sum(len(r.text.split()) for r in pieces.collect()) == sum(r.taken for r in rows)
    assert mixing.mixed_documents(empty).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    weight, want, open_sources = {"a": 1, "b": 2, "c": 3, None: 1}, {}, {"a": 10, "b": 1000, "c": 10, None: 500}
    while True:
        rate = (1520 - sum(want.values())) / sum(weight[s] for s in open_sources)
        over = [s for s, n in open_sources.items() if rate * weight[s] > 3 * n]
        if not over:
            break
        for s in over:
            want[s] = 3.0 * open_sources.pop(s)
    want |= {s: rate * weight[s] for s in open_sources}
    assert found == pytest.approx(want)


def test_permutation(spark):
    for size in (1, 2, 7, 64):
        df = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(5)).alias("i"))
        assert sorted(r.i for r in df.collect()) == list(range(size))


def test_near_duplicate_groups(docs, empty):
    def fingerprint(text):
        parts = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 4]), 42) for i in range(max(1, len(parts) - 3))] if parts else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [(d[0], fingerprint(d[1])) for d in documents()]
    groups = [{i} for i in range(len(prints))]
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    want = sorted(str((prints[i][0], f"{prints[i][1]:016x}", min((prints[k][0] for k in groups[i] if prints[k][0]), default=None)))
                  for i in range(len(prints)))
    for slice_size in (2, 1000):
        rows = simhash.near_duplicate_groups(docs, slice_size=slice_size).collect()
        assert sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in rows) == want
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_tree_finds_all_near_numbers():
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(50)]
    values += list({v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in values})
    tree = simhash.BKTree(values)
    for value in values:
        assert sorted(tree.near(value, 4)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 4]


def test_toxicity_on_held_out_documents(spark, empty):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        toxic = rng.random() < 0.25
        text = prose(i, 40) + (" zorgling grumfud" if toxic else "")
        rows.append((i, text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 600"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert sum((r.toxicity >= 0.3) == r.toxic for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame(documents(), SCHEMA)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, table.select("doc_id", "toxic"))).count() == 0


def test_tokens_equal_the_library(docs, words):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    odd = ["ΑΣ ΣΑΣ", "İstanbul I'M", "a\x1cb\x85c", "<|endoftext|>a<|startoftext|> B", "日本 ４５", "🙂👨‍👩‍👧 é", "ab" * 2000, "inging" * 400]
    for text in odd + [d[1] or "" for d in documents()]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(array("I", words.encode(text))) == ids
        assert "".join(words.decode(words.encode(text))) == library.decode(ids, skip_special_tokens=False)
    assert "".join(words.readable(words.encode("Ça va bien"))) == "ça va bien "
    rows = bpe.decode_documents(bpe.encode_documents(docs, words), words).collect()
    assert len(rows) == len(documents())


@pytest.mark.parametrize("after", ["", "\u0301", "\u0323\u0300b"])
def test_every_character_has_the_tokens_that_the_library_gives(words, after):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    codes = [*range(0xD800), *range(0xE000, 0x33480), *range(0xE0000, 0xE0200)]
    text = " ".join(f"a{chr(c)}{after}" for c in codes)
    assert len(text) > 3 * bpe.PIECE
    assert array("I", words.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_fingerprints_estimate_likeness(docs, empty):
    rows = {(r.doc_id, r.edited_sha256): r for r in minhash.compare_edited(docs).collect()}
    ordered = sorted(((d[0], d[1] or "") for d in documents()), key=lambda d: (d[0] is None, -(d[0] or 0)))

    def shingles(text):
        parts = text.lower().split()
        return {tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()

    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        row = rows[doc_id, hashlib.sha256(edited.encode()).hexdigest()]
        a, b = shingles(text), shingles(edited)
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
    assert minhash.compare_edited(empty).count() == 0


def test_language_on_held_out_documents(spark, empty):
    def text(seed, ends):
        rng = random.Random(seed)
        return " ".join(rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice(ends) for _ in range(30))

    ends = {"aa": ["nin", "sto"], "bb": ["eux", "que"]}
    rows = [(i, text(i, ends[k]), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(table.where("doc_id < 100"))
    found = {r.doc_id: r for r in language.identify_language(table, model).collect()}
    assert all(found[i].lang_pred == k and 0 <= found[i].score <= 1 for i, _, k in rows)
    odd = language.identify_language(spark.createDataFrame(documents(), SCHEMA), model).collect()
    assert len(odd) == len(documents()) and all(r.lang_pred == "und" for r in odd if r.doc_id in (4, 5, 6))
    assert language.identify_language(empty, language.fit_language(empty)).count() == 0


def test_language_sample_is_bounded_with_many_copies(spark):
    copies = spark.range(2000).selectExpr("id AS doc_id", "'one text for all' AS text", "'en' AS lang")
    assert 400 < language.sampled(copies, 500, 11).count() < 600


def test_forward_backward_equals_enumeration():
    from itertools import product
    rng = np.random.default_rng(1)
    emission, move = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    weights = {p: np.exp(sum(emission[0, t, k] for t, k in enumerate(p)) + sum(move[a, b] for a, b in zip(p, p[1:])))
               for p in product(range(3), repeat=4)}
    found, _ = language.forward_backward(emission, np.array([4]), move)
    for t in range(4):
        want = [sum(w for p, w in weights.items() if p[t] == k) / sum(weights.values()) for k in range(3)]
        assert found[0, t] == pytest.approx(want)


def test_secrets(spark, empty):
    # Made-up keys.
    random_key = "q7Zp0XvK3mTgB9sLwR2dYc8N"
    texts = ["", None, 'Token = "abc123def" é AKIA' + "Q7" * 8, "x " + "0f" * 13, "secret: abc", "é" * 5 + " " + random_key + " end",
             "a " + "kalotenmirusorvelingestena" + " b", "token=token: abcdefg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chars = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    rng = random.Random(2)
    samples = spark.createDataFrame([("".join(rng.choice(chars) for _ in range(40)), True) for _ in range(200)]
                                    + [(w, False) for w in WORDS * 20], "value string, random boolean")
    spans = {r.doc_id: r.spans for r in secrets.secret_report(docs, samples=samples).collect()}
    assert spans == {0: "", 1: "", 2: "assign:0:18,access:22:42", 3: "hex:2:28", 4: "", 5: f"random:6:{6 + len(random_key)}", 6: "", 7: ""}
    assert secrets.secret_report(empty).count() == 0


def test_compact_windows_equal_enumeration():
    rng = np.random.default_rng(0)
    for trial in range(100):
        hashes = rng.integers(0, 20, rng.integers(1, 60)).astype(np.uint64)
        width = int(rng.integers(1, 9))
        want = set()
        for centre, own in enumerate(hashes):
            left = right = centre
            while left > 0 and hashes[left - 1] > own:
                left -= 1
            while right + 1 < len(hashes) and hashes[right + 1] >= own:
                right += 1
            if own and right - left + 1 >= width:
                want.add((centre, left, right))
        assert set(zip(*[part.tolist() for part in passages.compact_windows(hashes, width)])) == want


def test_shared_passages(docs, empty):
    pairs = {frozenset((r.doc_id, r.other_id)): r for r in passages.shared_passages(docs).collect()}
    joined = {i for pair in pairs for i in pair}
    assert joined == {1, 2, 3, 9}
    assert all(r.n_words >= 50 and r.similarity >= 0.8 for r in pairs.values())
    assert passages.shared_passages(empty).count() == 0


def test_passages_are_found_beside_texts_that_hold_a_part_of_them(spark):
    rows = []
    for i in range(40):
        words = prose(100_000 + i, 60).split()
        parts = [words[:40], words[20:], words, words]
        rows += [(4 * i + k, " ".join([prose(10 * i + k, 70), *part, prose(7000 + 10 * i + k, 70)])) for k, part in enumerate(parts)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(min(r.doc_id, r.other_id), max(r.doc_id, r.other_id)) for r in found if r.n_words >= 58}
    assert pairs == {(4 * i + 2, 4 * i + 3) for i in range(40)}


def test_every_place_of_a_shared_passage_is_found(spark):
    rows, places = [], {}
    for i in range(0, 80, 2):
        passage = prose(1000 + i, 60 + i)
        once = " ".join([prose(2000 + i, 70), passage, prose(3000 + i, 70)])
        twice = " ".join([prose(4000 + i, 70), passage, prose(5000 + i, 90), passage, prose(6000 + i, 70)])
        repeating = i + i // 2 % 2
        rows += [(repeating, twice), (i + i + 1 - repeating, once)]
        places[repeating] = [(70, 130 + i), (220 + i, 280 + 2 * i)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {(r.doc_id, r.first_word, r.first_word + r.n_words) for r in found}
    spans |= {(r.other_id, r.other_first_word, r.other_first_word + r.n_words) for r in found}
    for doc_id, wanted in places.items():
        for first, end in wanted:
            assert any(d == doc_id and a <= first + 2 and b >= end - 2 for d, a, b in spans), (doc_id, first)


def test_compact_windows_match_brute_force():
    rng = np.random.default_rng(5)
    for size in range(60):
        width = int(rng.integers(1, 9))
        hashes = rng.integers(0, 30, size).astype(np.uint64)
        expected = []
        for i, own in enumerate(hashes):
            left, right = i, i
            while left > 0 and hashes[left - 1] > own:
                left -= 1
            while right + 1 < size and hashes[right + 1] >= own:
                right += 1
            if own and right - left + 1 >= width:
                expected.append((i, left, right))
        assert list(zip(*passages.compact_windows(hashes, width))) == expected


def test_stretches_of_many_pairs_match_single_pairs():
    rng = np.random.default_rng(6)
    pairs = []
    for _ in range(40):
        a = rng.integers(0, 1 << 32, int(rng.integers(0, 90)))
        b = np.r_[rng.integers(0, 1 << 32, int(rng.integers(0, 30))), a[rng.random(len(a)) < 0.97]]
        pairs.append((a, b))

    def stretches(some):
        a, b = ([pair[side] for pair in some] for side in (0, 1))
        return passages.similar_stretches(np.concatenate(a), np.array([len(x) for x in a]), np.concatenate(b), np.array([len(x) for x in b]), 20, 0.8)

    together = sorted(map(tuple, stretches(pairs).T))
    assert together == sorted((i, *row[1:]) for i, pair in enumerate(pairs) for row in stretches([pair]).T)
    assert together and all(end - start >= 20 and share >= 0.8 for _, start, end, _, share in together)


@pytest.mark.parametrize("size", [50, 55, 60, 70, 120])
def test_passages_with_an_edited_word_are_found(size):
    width = passages.PASSAGE - passages.SHINGLE_WORDS + 1
    own = [f"own{i}" for i in range(size)]
    around = [[f"{side}{i}" for i in range(60)] for side in "abcd"]
    for place in range(size):
        for changed in (["new"], ["new", "er"], []):
            if size == 50 and len(changed) != 1:
                continue  # under the limit
            edited = own[:place] + changed + own[place + 1:]
            a, b = (passages.shingle_hashes(" ".join(left + text + right).encode()).astype(np.uint32).astype(np.int64)
                    for left, text, right in ((around[0], own, around[1]), (around[2], edited, around[3])))
            found = passages.similar_stretches(a, np.array([len(a)]), b, np.array([len(b)]), width, 0.8).T
            assert len(found) == 1, (place, changed)
            _, start, end, other, share = found[0]
            # An edit next to the border may be left out; the rest of the passage is in.
            assert start <= 60 + (place + 1 if place < 5 else 0)
            assert end >= 60 + size - 4 - (size - place if place >= size - 5 else 0)
            assert end - start >= width and share >= 0.8


def test_counts_follow_edits(spark, docs, empty, words):
    tree_docs = token_counts.count_tokens(docs, words)
    rng = random.Random(3)
    tree = tree_docs.where("doc_id = 8").first()
    pieces = token_counts.cut(tree.text)
    state = token_counts.TokenTree(pieces, list(tree.tree.tokens), lambda p: len(words.encode(p)) // 4)
    text = tree.text
    for _ in range(60):
        start = rng.randrange(len(text) + 1)
        end, insert = start + rng.choice([0, 1, 5, 700]), rng.choice(["", "x", " y ", prose(7, 60), "\n"])
        text = text[:start] + insert + text[end:]
        state.replace(start, end, insert)
        assert "".join(state.pieces) == text and state.tokens[1] == len(words.encode(text)) // 4
    edits = "array(named_struct('start', 0, 'end', 3, 'insert', 'New '), null, named_struct('start', 99999, 'end', 0, 'insert', ' end'))"
    for r in token_counts.count_after_edits(tree_docs.selectExpr("*", f"{edits} AS edits"), words).collect():
        assert r.edited_tokens == len(words.encode(r.edited)) // 4
    assert token_counts.count_tokens(empty, words).count() == 0


def test_random_keys_are_found_without_samples(spark, data_dir):
    rng = random.Random(8)
    # Made-up keys, and made-up long identifiers of the ordinary kind.
    keys = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(36)) for _ in range(100)]
    names = ["getCustomerAccountByIdentifier", "internationalization_settings", "maximum_connections_per_server", "TheQuickBrownFoxJumpsOver",
             "----------------------------", "configuration/default/production", "numberOfRetriesBeforeFailure", "first-second-third-fourth-fifth",
             "zzzzzzzzzzzzzzzzzzzzzzzzzz", "src/main/resources/application"]
    texts = spark.createDataFrame([(-1 - i, f"some words {t} and others") for i, t in enumerate(keys + names)], "doc_id long, text string")
    corpus = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    found = {r.doc_id for r in secrets.secret_report(corpus.unionByName(texts)).where("doc_id < 0 AND spans != ''").collect()}
    assert len([i for i in found if i >= -100]) >= 90
    assert not [i for i in found if i < -100]


def test_samples_of_very_large_tables_are_not_empty(spark):
    rows = spark.range(0, 2_000_000, 1, 4)
    assert 1500 < rows.where(common.chosen(0.001, F.col("id"))).count() < 2500
    assert rows.where(common.chosen(1.0, F.col("id"))).count() == 2_000_000
    # 12,000 of 50 billion: hashes below the threshold exist, about one in four million.
    highest = spark.range(1).select(common.chosen(12_000 / 50e9, F.col("id")))._jdf.queryExecution().analyzed().toString()
    assert str(int(12_000 / 50e9 * 2**64) - 2**63) in highest
