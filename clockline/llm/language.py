"""Language identification by character language models.

One interpolated Kneser-Ney model per language predicts each character of a
word from the three before it. The counts of all languages lie side by side in
sorted arrays of n-gram hashes. A text gets the language whose model needs the
fewest bits per character; texts that fit even that model worse than nearly all
known texts of the language are marked as not accepted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockline.llm.arrays import ranges, slices
from clockline.llm.components import saved

#: Characters per n-gram.
ORDER = 4
#: N-gram hashes have this many bits, which bounds the model: at most 2**HASH_BITS counts per order and language.
HASH_BITS = 18
#: Known texts that a language needs for a limit of its own; with fewer, those of all languages set it.
OWN_LIMIT = 20
#: Share of known texts that the limit of their own language accepts.
ACCEPTED = 0.99
#: Words counted, or remembered with their scores, in one task at most.
HELD_WORDS = 500_000
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = WORD.findall((text or "").lower())
    return found if "".join(found).isalpha() else [w for w in found if any(map(str.isalpha, w))]


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """ORDER characters of 16 bits packed into one number for each character and the end of all words, and how many a word has.

    Words begin after blanks and end with one.
    """
    units = np.frombuffer((" " * (ORDER - 1) + (" " * ORDER).join(words) + " ").encode("utf-16-le"), "<u2").astype(np.uint64)
    codes = np.zeros(len(units) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        codes = codes << np.uint64(16) | units[i : i + len(codes)]
    lengths = np.array([len(w.encode("utf-16-le")) // 2 + 1 for w in words], np.int64)
    # Between two words, ORDER - 1 windows hold the end of one and the beginning of the next.
    return codes[ranges(np.cumsum(lengths + ORDER - 1) - lengths - ORDER + 1, lengths)], lengths


def hashed(codes: np.ndarray) -> np.ndarray:
    return ((codes ^ codes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def suffix(codes: np.ndarray, characters: int) -> np.ndarray:
    """The last characters of packed n-grams."""
    return codes & np.uint64((1 << 16 * characters) - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, half, code, n) of all n-grams of the texts."""
    counts: dict[tuple[str, int], Counter[str]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, half), own in counts.items():
            codes, lengths = ngrams(list(own))
            distinct, at = np.unique(codes, return_inverse=True)
            n = np.bincount(at, np.repeat(np.fromiter(own.values(), np.int64, len(own)), lengths), len(distinct)).astype(np.int64)
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), half, np.int32)), pa.array(distinct.view(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "half", "code", "n"])
        counts.clear()

    for batch in batches:
        for lang, half, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "half", "text"))):
            if words := words_of(text):
                counts.setdefault((lang, half), Counter()).update(words)
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from rows()
    yield from rows()


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, size, role, hash, n, kinds): each n-gram by its own hash and by that of its context."""
    for batch in batches:
        codes, size = batch.column("code").to_numpy().view(np.uint64), batch.column("size")
        for role, of in (("ngram", codes), ("context", codes >> np.uint64(16))):
            columns = [batch.column("lang"), size, pa.array([role] * len(codes), pa.string()), pa.array(hashed(of)), batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "role", "hash", "n"])


def half_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs by lang and half, of all rows (lang, half, text)."""
    counted = texts.select("lang", "half", "text").mapInArrow(_counted, "lang string, half int, code long, n long")
    return saved(counted.groupBy("lang", "half", "code").agg(F.sum("n").alias("n")), "ngrams")


def ngram_counts(texts: DataFrame) -> DataFrame:
    """What the models need of all rows (lang, text): hashed counts by lang, size and role."""
    return model_counts(half_counts(texts.withColumn("half", F.lit(0))))


def model_counts(counted: DataFrame) -> DataFrame:
    """Hashed counts by lang, size and role from rows of half_counts.

    Shorter n-grams count the different characters before them, as Kneser-Ney
    smoothing asks, not their occurrences.
    """
    full = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    levels, level = [full.withColumn("size", F.lit(ORDER))], full
    for size in range(ORDER - 1, 0, -1):
        last = F.col("code").bitwiseAND(F.lit((1 << 16 * size) - 1))
        level = level.select("lang", last.alias("code")).groupBy("lang", "code").agg(F.count("*").alias("n"))
        levels.append(level.withColumn("size", F.lit(size)))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    rows = every.mapInArrow(_hashed_counts, "lang string, size int, role string, hash int, n long")
    return rows.groupBy("lang", "size", "role", "hash").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))


@dataclass
class Level:
    """Sorted hashes of n-grams and contexts of one size, with a column for each language."""

    ngrams: np.ndarray
    counts: np.ndarray  # less the discount
    contexts: np.ndarray
    totals: np.ndarray
    passed: np.ndarray  # probability left to shorter n-grams


def _at(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of `wanted` in sorted `hashes`; the last row, which stands for none, if absent."""
    at = np.searchsorted(hashes, wanted)
    at[at == len(hashes)] = 0
    return np.where(hashes[at] == wanted, at, len(hashes)) if len(hashes) else np.zeros(len(wanted), np.int64)


class LanguageModels:
    """The models of all languages. `limits` and `confidence` come from tune()."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(set(counts["lang"].to_pylist()))
        lang = np.searchsorted(np.array(self.languages, object), np.array(counts["lang"].to_pylist(), object)) if len(counts) else np.zeros(0, int)
        size, hashes, n, kinds = (counts[c].to_numpy().astype(np.int64) for c in ("size", "hash", "n", "kinds"))
        is_ngram, width = np.array(counts["role"].to_pylist(), object) == "ngram", len(self.languages)

        def matrix(rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
            found, at = np.unique(hashes[rows], return_inverse=True)
            out = np.zeros((len(values), len(found) + 1, width))
            for own, value in zip(out, values):
                own[at, lang[rows]] = value[rows]
            return (found, *out)

        self.levels = []
        for k in range(1, ORDER + 1):
            grams, count = matrix((size == k) & is_ngram, n)
            once, twice = ((count == x).sum(0) for x in (1, 2))
            discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
            contexts, total, followers = matrix((size == k) & ~is_ngram, n, kinds)
            passed = np.where(total > 0, discount * followers / np.maximum(total, 1), 1.0)
            self.levels.append(Level(grams, np.maximum(count - discount, 0), contexts, np.maximum(total, 1), passed))
        self.centre, self.limits, self.confidence = np.zeros(width), np.full(width, np.inf), np.array([2.0, 1.0])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.bits, self.lengths = np.zeros((0, len(self.languages))), np.zeros(0, np.int64)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """The chance of each n-gram's last character after the others, in each language."""
        p = np.full((len(codes), len(self.languages)), 2.0**-16)
        for k, level in enumerate(self.levels, 1):
            own = suffix(codes, k)
            context = _at(level.contexts, hashed(own >> np.uint64(16)))
            p = level.counts[_at(level.ngrams, hashed(own))] / level.totals[context] + level.passed[context] * p
        return p

    def word_bits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word and its end, and the characters that are."""
        codes, lengths = ngrams(words)
        distinct, at = np.unique(codes, return_inverse=True)  # words share most of their n-grams
        return -np.add.reduceat(np.log2(self.probabilities(distinct))[at], np.cumsum(lengths) - lengths), lengths

    def text_bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character that each language needs for each text, and the texts' characters (0 without letters)."""
        words = [words_of(t) for t in texts]
        every = list(chain.from_iterable(words))
        new = list(set(every) - self.known.keys())
        if len(self.known) + len(new) > HELD_WORDS:
            self.forget()
            new = list(set(every))
        if new:
            bits, lengths = zip(*(self.word_bits(new[i : i + 20_000]) for i in range(0, len(new), 20_000)))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.bits, self.lengths = np.concatenate([self.bits, *bits]), np.concatenate([self.lengths, *lengths])
        at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        ends = np.r_[0, np.cumsum([len(own) for own in words])]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.bits[at], axis=0)])
        characters = np.diff(np.r_[0, np.cumsum(self.lengths[at])][ends])
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(characters, 1)[:, None], characters

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: language (-1 for none), how far the next one is behind, how badly the text fits, bits per character, characters.

        Distances grow with the square root of the length, as certainty does.
        """
        bits, characters = self.text_bits(texts)
        if not self.languages:
            nothing = np.zeros(len(texts))
            return np.full(len(texts), -1), nothing, nothing, nothing, characters
        best, row, root = bits.argmin(1), np.arange(len(texts)), np.sqrt(characters)
        least = bits[row, best]
        next_best = np.partition(bits, 1, axis=1)[:, 1] if len(self.languages) > 1 else least + 16
        return np.where(characters > 0, best, -1), (next_best - least) * root, (least - self.centre[best]) * root, least, characters

    def tune(self, judged: DataFrame) -> None:
        """Learn from all judged texts of known language how sure a distance makes, and how badly a text of each language may fit.

        Spark adds the texts up: by steps of one per cent of the distance, and by
        rounded bits, so that what arrives here does not grow with the texts.
        """
        steps = judged.groupBy((F.col("found") == F.col("lang")).alias("right"), F.floor(F.log1p("ahead") * 100).alias("step"))
        steps = steps.agg(F.count("*").alias("n"), F.avg("ahead").alias("ahead")).toArrow()
        right, n, ahead = (np.array(steps[c].to_pylist(), float) for c in ("right", "n", "ahead"))
        x, w = np.stack([np.ones(len(right)), ahead], 1), self.confidence
        for _ in range(30):  # logistic regression, held near its start where texts say little
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w = w + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (n * (right - p)) - (w - self.confidence)).clip(-1, 1)
        self.confidence = np.array([w[0], max(w[1], 0.0)])

        known = judged.where("found = lang")
        middle = F.percentile(F.round("bits", 3), F.lit(0.5))
        centres = {r[0]: r[2] for r in known.rollup("found").agg(F.count("*"), middle).collect() if r[1] >= OWN_LIMIT}
        if None not in centres:  # the row of all languages
            return

        def limit(centre: Column) -> Column:
            return F.percentile(F.round((F.col("bits") - centre) * F.sqrt("characters"), 2), F.lit(ACCEPTED))

        limits = {None: known.agg(limit(F.lit(centres[None]))).first()[0]}
        own = [(lang, centre) for lang, centre in centres.items() if lang is not None]
        if own:
            table = judged.sparkSession.createDataFrame(own, "found string, centre double")
            limits |= {r[0]: r[1] for r in known.join(F.broadcast(table), "found").groupBy("found").agg(limit(F.col("centre"))).collect()}
        for k, lang in enumerate(self.languages):
            key = lang if lang in limits else None
            self.centre[k], self.limits[k] = centres[key], limits[key]


def _judged(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    names = np.array([*models.languages, UNKNOWN], object)
    for part in slices(batches, "text", 4 << 20):
        best, ahead, _, least, characters = models.judge(part.column("text").to_pylist())
        columns = [part.column("lang"), pa.array(names[best], pa.string()), *(pa.array(x) for x in (ahead, least, characters))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "found", "ahead", "bits", "characters"]).filter(pa.array(best >= 0))


def fit_languages(documents: DataFrame, is_training: Column | None = None) -> LanguageModels:
    """Models of all languages in (doc_id, text, lang, ...), from every row with a text and a language that `is_training` holds for.

    Confidence and limits come from the same rows: models of one half, dealt by
    a hash of the ids, judge the texts of the other half, which they have not seen.
    """
    known = documents.where("lang is not null")
    known = known.where(is_training) if is_training is not None else known
    known = known.select("text", "lang", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half"))
    counted = half_counts(known)
    judged = []
    for half in (0, 1):
        others = LanguageModels(model_counts(counted.where(F.col("half") != half)).toArrow())
        if others.languages:
            texts = known.where(F.col("half") == half).select("lang", "text")
            schema = "lang string, found string, ahead double, bits double, characters long"
            judged.append(saved(texts.mapInArrow(partial(_judged, models=others), schema), "judged"))
    models = LanguageModels(model_counts(counted).toArrow())
    if judged:
        models.tune(reduce(DataFrame.union, judged))
    return models


def _languages(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    names = np.array([*models.languages, UNKNOWN], object)
    limits = np.r_[models.limits, -np.inf]
    for part in slices(batches, "text", 4 << 20):
        best, ahead, misfit, bits, _ = models.judge(part.column("text").to_pylist())
        found = best >= 0
        score = np.where(found, 1 / (1 + np.exp(-np.clip(models.confidence[0] + models.confidence[1] * ahead, -30, 30))), 0.0)
        columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(bits, pa.float64(), mask=~found), pa.array(found & (misfit <= limits[best]))]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "bits_per_character", "accepted"])


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Per row of (doc_id, text, ...): doc_id, lang_pred, score, bits_per_character and accepted.

    lang_pred is the language whose model fits the whole text best, `und` for
    null texts and texts without letters, whose score is 0. score is the chance
    that it is right, given that the text has one of the known languages;
    accepted tells whether it fits that language as its own texts do. Equal
    fits go to the first language in alphabetical order. Other columns are
    ignored.
    """
    schema = "doc_id long, lang_pred string, score double, bits_per_character double, accepted boolean"
    return documents.select("doc_id", "text").mapInArrow(partial(_languages, models=models), schema)
