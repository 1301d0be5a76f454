"""Spelling variants, language models and fill-in-the-middle examples on made-up rows with odd ones among them."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from clockline.llm import language, middle, spelling


def made_up_words(seed: int, n: int) -> list[str]:
    """Frequent words and misspelt ones: a letter lost, doubled or replaced at any place."""
    draw = np.random.default_rng(seed)
    stems = ["".join(draw.choice(list("abcdéß"), 6 + k % 5)) for k in range(12)]
    words = []
    for _ in range(n):
        word = stems[int(draw.integers(12) ** 2 / 12)]
        at, kind = int(draw.integers(len(word) + 1)), draw.integers(12)
        if kind < 3:
            word = word[:at] + ("", "a", "ß")[kind] + word[at + (kind != 1) :]
        words.append(word)
    return words


@pytest.fixture(scope="module")
def texts(spark):
    words = made_up_words(3, 3000)
    rows = [(i, " ".join(words[i * 300 : i * 300 + 300]), i) for i in range(10)]
    odd = [(10, None, 0), (11, "", 0), (12, "Short words; 12 x² 中文", 0), (None, "Abcdefgh1abcdefgh", 0), (3, rows[3][1], 3)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, word long")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_spelling_forms_equal_all_pairs(texts):
    counts = Counter(w for r in texts.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").replace("A", "a")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    assert sum(map(len, near.values())) > 100
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    want = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    got = spelling.spelling_forms(texts).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_join_of_words_gathers_a_side(texts):
    plan = spelling.near_words(spelling.word_counts(texts))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_roots_follow_long_chains(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, form string")
    assert {r.root for r in spelling._roots(forms, 10**10).collect()} == {"w9"}


def test_pivots_share_no_letter_and_cost_least():
    draw = np.random.default_rng(1)
    for _ in range(500):
        cost = draw.integers(0, 9, 9).tolist()
        places = sorted(draw.choice(9, 3 + int(draw.integers(4)), replace=False).tolist())
        a, b = spelling.pivots(places, cost)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[i] + cost[j] for i in places for j in places if j - i >= 2)


def test_cuts_keep_the_text_and_its_units(spark):
    texts = ["", None, "a", "one two, three", "é中𝒳 x<yz\n\n" * 20, "has a <S> mark", "ab" * 500, "中" * 300]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 30)] + [(None, "no id", "y")], "doc_id long, text string, form string")
    got = middle.fill_in_middle(rows).collect()
    assert len(got) == len(texts) * 30 + 1
    forms = Counter()
    for r in got:
        text = (texts[r.doc_id % len(texts)] if r.doc_id is not None else "no id") or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        forms[r.form] += 1
        assert r.n == len(units) and middle.restore(r.output.encode(), r.form).decode() == text
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None is r.middle_chars
            continue
        first, second = sorted(d % (len(units) + 1) for d in middle.draws(r.doc_id, 1)[:2])
        prefix, between, rest = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(between))
        assert r.output == (f"<P>{prefix}<S>{rest}<M>{between}" if r.form == "psm" else f"<S>{rest}<P>{prefix}<M>{between}")
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 10


def test_character_cuts_convert_both_ways():
    text = "aé中𝒳b" * 7
    data = np.frombuffer(text.encode(), np.uint8)
    count = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in count])
    exceptions = middle.Exceptions(data)
    assert exceptions.to_bytes(count).tolist() == places.tolist()
    assert exceptions.to_characters(places).tolist() == count.tolist()


def test_languages_hold_on_unseen_documents(spark, sf001):
    from pyspark.sql import functions as F

    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.col("doc_id") % 4 == 0
    odd = [(-1, None), (-2, ""), (-3, "12 + 3 = ?"), (-4, "²"), (-5, "The² the"), (-6, "ффф жжж щщщ " * 20)]
    models = language.fit_languages(documents, ~unseen)
    found = language.identify_language(documents.where(unseen).select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string")), models)
    rows = {r.doc_id: r for r in found.collect()}
    right = [rows[r.doc_id].lang_pred == r.lang for r in documents.where(unseen).collect()]
    assert sum(right) / len(right) > 0.98
    assert all((rows[i].lang_pred, rows[i].score, rows[i].accepted) == ("und", 0, False) for i in (-1, -2, -3, -4))
    assert rows[-5].lang_pred == "en" and not rows[-6].accepted
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_characters_of_known_words_have_a_whole_probability(spark):
    texts = spark.createDataFrame([("x", "abc abd ab"), ("x", "ba"), ("y", "aaa b")], "lang string, text string")
    models = language.LanguageModels(language.ngram_counts(texts).toArrow())
    assert models.languages == ["x", "y"]
    followers = [language.ngrams(["ab" + c])[0][2:3] for c in "abcdefg"] + [language.ngrams(["ab"])[0][2:3]]
    total = sum(models.probabilities(codes)[0] for codes in followers)
    unseen = models.probabilities(language.ngrams(["abz"])[0][2:3])[0]
    assert np.allclose(total + (2**16 - len(followers)) * unseen, 1) and np.all(unseen > 0)


def test_empty_tables_give_empty_results(spark, texts):
    none = texts.limit(0)
    assert spelling.spelling_forms(none).count() == 0 == middle.fill_in_middle(none).count()
    models = language.fit_languages(none.selectExpr("doc_id", "text", "'en' as lang"))
    assert language.identify_language(none, models).count() == 0
    assert {r.lang_pred for r in language.identify_language(texts, models).collect()} == {"und"}


def test_every_labelled_text_counts_in_the_models_and_their_limits(spark, monkeypatch):
    # Made-up words, each in one text only.
    rows = [(i, "".join(chr(97 + int(d)) for d in f"{i * 7919:07d}") + " word", "xy"[i % 2]) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = []
    tune = language.LanguageModels.tune
    monkeypatch.setattr(language.LanguageModels, "tune", lambda models, rows: (judged.append(rows.count()), tune(models, rows)))
    models = language.fit_languages(texts)
    whole = language.LanguageModels(language.ngram_counts(texts).toArrow())
    assert all(np.array_equal(a.totals, b.totals) for a, b in zip(models.levels, whole.levels))
    assert judged == [300] and np.isfinite(models.limits).all()


def test_known_chunks_take_little_memory():
    from clockline.llm.vocabulary import ChunkEncoder

    asked = []

    def lengths(chunks):
        asked.append(len(chunks))
        return np.array([len(c) for c in chunks], np.int32), np.ones(len(chunks), np.int64)

    words = [b"%07d" % i for i in range(100_000)] + [b"a longer one", b"0000001"]
    data, cuts = np.frombuffer(b"".join(words), np.uint8), np.r_[0, np.cumsum([len(w) for w in words])]
    encoder = ChunkEncoder(lengths)
    tracemalloc.start()
    try:
        for _ in range(2):
            ids, counts = encoder(data, cuts)
            assert ids.tolist() == [len(w) for w in words] and (counts == 1).all()
        del ids, counts
        assert tracemalloc.get_traced_memory()[0] < 40 * len(words)
    finally:
        tracemalloc.stop()
    assert asked == [100_001]  # the second time every chunk was known
    small = ChunkEncoder(lengths, limit_bytes=1000)
    for _ in range(2):
        assert small(data, cuts)[0].tolist() == [len(w) for w in words]
    assert len(small.known) == 100_001  # forgotten before the second time, not added to
