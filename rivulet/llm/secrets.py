"""Secret scans: known formats, and random-looking strings told from ordinary ones.

Three formats are matched by pattern: assignments to a name such as password, access keys and
long hexadecimal strings. Any other long run of key characters is judged by two Markov models
of letter pairs, one of random strings and one of ordinary words and identifiers: when the
first explains the run better by a clear margin, it is reported as ``random``.

Positions count code points, ends are exclusive. Null texts count as empty.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, bound, chosen, stage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# By kind, in the order in which they are listed at one position: the pattern, the group that
# holds the secret, and its fewest characters where the pattern doesn't say.
KINDS = {"assign": (ASSIGN, 2, 6), "access": (ACCESS, 0, 0), "hex": (HEX, 0, 0)}
# Characters of keys; any other character gets number 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
# Log-likelihood ratio per character from which a run counts as random. Long identifiers stay below, keys are well above.
MARGIN = 3.2
# Weight of a character's own frequency against the sightings of a pair.
PRIOR = 5.0
# What keys are made of: letters and digits, also with the signs of the two Base64 forms, or of one case.
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
KEY_ALPHABETS = (LETTERS + LETTERS.upper() + DIGITS, LETTERS + LETTERS.upper() + DIGITS + "+/", LETTERS + LETTERS.upper() + DIGITS + "-_",
                 LETTERS + DIGITS, LETTERS.upper() + DIGITS)
# Random strings that teach what is random.
RANDOM = 2_000
# Documents whose words teach what is ordinary, about.
SAMPLE = 2_000


def _spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """The matches of ``pattern`` whose ``value``, a group of it, is long enough, with ``start`` and ``end``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their positions.
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.char_length(gap) + F.char_length(hit))
    ends = F.aggregate(F.filter(steps, lambda s: s.isNotNull()), F.array(F.lit(0)),
                       lambda found, step: F.array_append(found, F.element_at(found, -1) + step))
    spans = F.zip_with(hits, F.slice(ends, F.lit(2), F.size(hits)), lambda hit, end: F.struct(
        (end - F.char_length(hit)).alias("start"), end.alias("end"), F.regexp_extract(hit, pattern, group).alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.char_length(s["value"]) >= least)).otherwise(none)


def _pairs(text: Column) -> Column:
    """A number for every two neighbouring characters of a string, from their numbers in the alphabet."""
    numbers = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def paired(n: Column) -> Column:
        count = F.greatest(F.size(n) - 1, F.lit(0))
        return F.zip_with(F.slice(n, F.lit(1), count), F.slice(n, F.lit(2), count), lambda a, b: a * (len(ALPHABET) + 1) + b)

    return bound(numbers, paired)


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of characters.

    ``samples`` has ``value`` and the label ``random``. A pair that is rare in the
    samples falls back on how common its second character is. Without samples all strings
    are equally likely. The result
    has one number for every two characters of the alphabet, whatever the number of samples.
    """
    size = len(ALPHABET) + 1
    pairs = samples.where("random is not null").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    firsts, seconds, totals = Counter(), Counter(), Counter()
    for (label, pair), n in counts.items():
        firsts[label, pair // size] += n
        seconds[label, pair % size] += n
        totals[label] += n

    def log_share(label: bool, pair: int) -> float:
        alone = (seconds[label, pair % size] + 1) / (totals[label] + size)
        return math.log((counts.get((label, pair), 0) + PRIOR * alone) / (firsts[label, pair // size] + PRIOR))

    return [log_share(True, p) - log_share(False, p) for p in range(size * size)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a whole string. A pair that repeats counts once, as in rulers and padding."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return bound(table, lambda t: F.aggregate(F.array_distinct(_pairs(value)), F.lit(0.0), lambda total, pair: total + F.get(t, pair)))


def random_strings(spark: SparkSession, number: int = RANDOM, length: int = 40) -> DataFrame:
    """``number`` random strings as ``value``, over each of the alphabets that keys use in turn; the same ones in every run."""
    alphabet = F.element_at(F.array(*map(F.lit, KEY_ALPHABETS)), (F.col("id") % len(KEY_ALPHABETS) + 1).cast("int"))
    letters = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.substr(
        alphabet, (F.pmod(F.xxhash64("id", i), F.length(alphabet)) + 1).cast("int"), F.lit(1)))
    return spark.range(number).select(F.array_join(letters, "").alias("value"))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, sample: int = SAMPLE, margin: float = MARGIN) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (``start``, ``kind_no``, ``end``, ``kind``, ``value``), for every document.

    ``samples`` (``value``, ``random``) teaches the models. By default they learn from random strings over the
    usual key alphabets, and from the words of about ``sample`` documents as ordinary ones.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {**KINDS, "random": (RUN, 0, 0)}
    found = stage(docs.select("doc_id", *[_spans(text, *p).alias(kind) for kind, p in patterns.items()]), "secrets_found")
    if samples is None:
        share = min(1.0, sample / max(1, found.count()))
        some = docs.where(chosen(share, F.col("text")))
        # The runs to be judged teach nothing. Whole texts with capitals or signs in place of blanks stand for identifiers and paths.
        rest = F.regexp_replace("text", RUN, " ")
        names = F.array(F.translate(F.initcap(rest), " ", ""), F.translate(F.upper(rest), " ", "_"), *[F.translate(rest, " ", sign) for sign in "_-/"])
        words = some.select(F.explode(F.concat(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), names)).alias("value"))
        formats = "|".join(pattern for pattern, _, _ in KINDS.values())
        samples = random_strings(docs.sparkSession).withColumn("random", F.lit(True)).unionByName(
            words.where(~F.col("value").rlike(formats)).withColumn("random", F.lit(False)))
    ratios = pair_ratios(samples)

    def listed(kind: str, number: int) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"),
                                                    F.lit(kind).alias("kind"), s["value"].alias("value")))

    known = F.concat(*[listed(kind, i) for i, kind in enumerate(KINDS)])
    more = F.filter(listed("random", len(KINDS)), lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                    & (randomness(s["value"], ratios) >= margin * F.length(s["value"])))
    return found.select("doc_id", F.array_sort(F.concat(known, more)).alias("spans"))


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """Counts and positions of the secrets of every document; options as for :func:`find_secrets`.

    Positions are written ``kind:start:end``, by start, joined by commas. ``base_sha256`` covers the
    known formats, ``spans`` lists all.
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return find_secrets(docs, **options).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
