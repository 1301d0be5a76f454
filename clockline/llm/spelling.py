"""Spelling variants: words that are one typing error away from a much more frequent word.

Two words are near if exactly one inserted, deleted or replaced letter turns
one into the other. Each word chooses two rare letter pairs that do not
overlap, its pivots; one error spoils at most one of them. The other pivot must
then be among the rarest pairs of the near word, at a place that one error
allows, and all letters outside a short gap before or after it are the same.
Spark joins pivots and rare pairs on these letters and verifies the words that
meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.llm.components import saved

#: Shorter words have too few letter pairs for two pivots among the three rarest, and too many neighbours.
LEAST_LETTERS = 7
#: How many times more frequent a near word must be to count as the right form.
RATIO = 10
#: Words counted in one task before they are passed on.
HELD_WORDS = 500_000
#: Letter pairs whose frequency is known to every task; all others count as rare. Any order of pairs gives the same result.
COMMON_PAIRS = 10_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pc.ascii_lower(pa.array(counts.keys(), pa.string())), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(run.findall(text or ""))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(documents: DataFrame, occurrences: int = 2) -> DataFrame:
    """(word, n) of all runs of at least seven Latin letters that occur `occurrences` times or more, A-Z in lower case."""
    words = documents.select("text").mapInArrow(_count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def pair_counts(words: DataFrame) -> dict[str, int]:
    """In how many places of different words the most common letter pairs stand; at most COMMON_PAIRS of them."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select(F.explode(F.transform(places, lambda i: F.substr("word", i, F.lit(2)))).alias("pair"))
    common = pairs.groupBy("pair").count().orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS)
    return {r["pair"]: r["count"] for r in common.collect()}


def rare_pairs(word: str, often: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of the three rarest letter pairs (and of all as rare as the third), the costs of all places, and the third's cost."""
    cost = [often.get(word[i : i + 2], 0) for i in range(len(word) - 1)]
    third = sorted(cost)[2]
    return [i for i, c in enumerate(cost) if c <= third], cost, third


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The cheapest two of `places` whose pairs share no letter, by dynamic programming from left to right."""
    left, chosen, least, k = -1, (0, 0), None, 0
    for i in places:
        while places[k] <= i - 2:  # the cheapest pair that ends before this one
            if left < 0 or cost[places[k]] < cost[left]:
                left = places[k]
            k += 1
        if left >= 0 and (least is None or cost[left] + cost[i] < least):
            chosen, least = (left, i), cost[left] + cost[i]
    return chosen


@lru_cache(maxsize=10_000)
def gaps(letters: int, i: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Where the error can be in a word of so many letters if the pair at `i` stays: short stretches before it, and after it."""
    width, sides = max(2, letters // 3), []
    for low, high in ((0, i), (i + 2, letters)):
        parts = -(-(high - low) // width)
        sides.append([(low + (high - low) * k // parts, low + (high - low) * (k + 1) // parts) for k in range(parts)])
    return sides[0], sides[1]


def keys(word: str, places: list[int] | tuple[int, int], longer: tuple[int, ...]) -> list[int]:
    """Hashes of all letters outside each gap, `word` being so many letters longer than the word that brings the pivots."""
    found = set()
    for more in longer:
        letters = len(word) - more
        for i in places:  # an error before the pair also moves it
            if i - more >= 0:
                found.update(f"{word[:a]} {word[b + more :]}" for a, b in gaps(letters, i - more)[0])
            found.update(f"{word[:a]} {word[b + more :]}" for a, b in gaps(letters, i)[1])
    return [xxhash.xxh3_64_intdigest(k) >> 1 for k in found]


def _keys(batches: Iterator[pa.RecordBatch], often: dict[str, int], as_pivots: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            part, found, rarest = batch.slice(start, 20_000), [], []
            for word in part.column("word").to_pylist():
                places, cost, third = rare_pairs(word, often)
                found.append(keys(word, pivots(places, cost), (0,)) if as_pivots else keys(word, places, (-1, 0, 1)))
                rarest.append(third)
            columns = [part.column("word"), part.column("n"), pa.array(rarest, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "third", "keys"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among the distinct `words` (word, n), once each: a, a_n, b, b_n."""
    often = pair_counts(words)
    # A vocabulary has few bytes for the work that it takes: spread it over all cores.
    words = words.repartition(words.sparkSession.sparkContext.defaultParallelism)
    schema = "word string, n long, third long, keys array<long>"
    sides = []
    for name, as_pivots in (("a", True), ("b", False)):
        keyed = words.mapInArrow(lambda batches, own=as_pivots: _keys(batches, often, own), schema)
        sides.append(keyed.select(F.explode("keys").alias("key"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"), F.col("third").alias(f"{name}_third")))
    # The word whose third pair is rarer brings the pivots; the other word's rare pairs then include them.
    # Keys take far more room than Spark expects from the size of the words: neither side may be gathered for a broadcast.
    met = sides[0].join(sides[1].hint("merge"), "key").where("a_third <= b_third and a != b and levenshtein(a, b, 1) = 1")
    first = F.col("a") < F.col("b")
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return met.select(either("a", "b").alias("a"), either("a_n", "b_n").alias("a_n"), either("b", "a").alias("b"), either("b_n", "a_n").alias("b_n")).distinct()


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """(word, root) for links (word, form): each step doubles how far a word looks ahead."""
    roots, reach = forms.select("word", F.col("form").alias("root")), 1
    while RATIO**reach <= largest:  # counts grow RATIO-fold with each link
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reach *= 2
    return roots


def spelling_forms(documents: DataFrame) -> DataFrame:
    """Per word of (text, ...) with seven letters and two occurrences or more: word, form, root, n, n_near, form_n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, A-Z in
    lower case. n counts a word's occurrences and n_near its near words. form
    is the near word with the largest n (ties: the first in code-point order)
    if it occurs at least RATIO times as often, else null, and form_n its
    count. root follows forms to the last one and is the word itself without
    any. Null and empty texts hold no words; repeated rows count again; other
    columns are ignored.
    """
    words = saved(word_counts(documents), "words")
    near = near_words(words).selectExpr("stack(2, a, b, b_n, b, a, a_n) as (word, near, near_n)")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    right = -F.col("best.n") >= RATIO * F.col("n")
    known = saved(
        words.join(best.hint("merge"), "word", "left").select(
            "word", F.when(right, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(known.where("form is not null"), words.agg(F.max("n")).first()[0] or 0)
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
