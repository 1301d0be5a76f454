"""Training-data jobs on small made-up rows, against brute force, exact round trips and the tokenizers' own libraries."""

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clockline.llm import chat, html_text, near_vectors, packing, pieces, repeats, suffixes, token_files, topk, toxicity
from clockline.llm.vocabulary import tokenizer_file

WORDS = "the of and house river stone über été niño 中文 a.b, x! <|im_end|> don't 12 3.4".split()


def made_up_text(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return "".join(w + s for w, s in zip(draw.choice(WORDS, n), draw.choice([" ", " ", "  ", "\n", "\t"], n)))


@pytest.fixture(scope="module")
def documents(spark):
    """Plain, copied, nearly copied, self-repeating, empty and null texts; a repeated row; an extra column that clashes."""
    long = made_up_text(1, 300)
    texts = [long, long, long.replace("river", "lake", 2), made_up_text(2, 120), "tick tock " * 60, "", None, " \n", "two words", "Two  WORDS", long[200:700] + made_up_text(3, 80), "x" * 3000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 3), (None, "two words", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, row long")


def key(row):
    return tuple((v is None, v or 0) for v in row)


@pytest.mark.parametrize(("window", "crowd"), [(60, repeats.CROWD), (200, repeats.CROWD), (60, 1), (200, 0)])
def test_repeats_equal_a_count_of_all_windows(documents, window, crowd):
    rows = documents.collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    want = []
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        want.append((r.doc_id, len(d), int(gone.sum()), zlib.crc32(kept)))
    got = [(r.doc_id, len((r.text or "").encode()), sum(s.end - s.start for s in r.spans), zlib.crc32(repeats.cut(r.text, r.spans))) for r in repeats.repeated_spans(documents, window, crowd).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_suffix_array_equals_sorted_suffixes():
    for seed in range(200):
        draw = np.random.default_rng(seed)
        text = np.tile(draw.integers(0, 1 + seed % 4, 1 + seed % 23), 1 + seed % 3)
        data = bytes(text.tolist())
        want = sorted(range(len(data)), key=lambda i: data[i:])
        order = suffixes.suffix_array(text)
        assert order.tolist() == want
        shared = [0] + [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:])]
        assert suffixes.common_prefixes(text, order).tolist() == shared


def test_token_table_equals_the_library(spark, documents, scratch):
    from tokenizers import Tokenizer

    model = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_table(documents, f"{scratch}/tokens", model, end_id=2)
    library, start = Tokenizer.from_str(model.decode()), 0
    rows = token_files.read_token_table(spark, f"{scratch}/tokens").orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_pieces_equal_the_library_and_cover_the_source(documents):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id is not null").collect()}
    encoded = pieces.encode_pieces(documents, model)
    for row in encoded.where("doc_id is not null").collect():
        source = texts[row.doc_id].encode()
        assert row.ids == library.encode(texts[row.doc_id])
        ends = [*row.starts[1:], len(source)]
        assert b"".join(source[a:b] for a, b in zip(row.starts, ends)) == source
    for row in pieces.decode_pieces(encoded, model).where("doc_id is not null").collect():
        assert row.text == library.decode(library.encode(texts[row.doc_id]))


def message(number: int, data: bytes) -> bytes:
    """A protocol-buffer field that holds `data`."""
    size, rest = b"", len(data)
    while rest > 127:
        size, rest = size + bytes([rest & 127 | 128]), rest >> 7
    return bytes([number << 3 | 2]) + size + bytes([rest]) + data


def test_pieces_of_a_model_with_a_character_map():
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

    # The library's own compatibility map, added to a model that has none.
    rules = dict(pieces._fields(dict(pieces._fields(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()))[3]))
    model = tokenizer_file("piece_bpe_32k.model") + message(3, message(2, rules[2]))
    signs = ["ｱ", "ﾞ", "ﬁ", "é", "e\u0301", "\u200b", " ", "  ", "\u3000", "the ", "\t", "\r\n", "①", "㌔", "▁", "\x01", "\x7f", "½", "한", "\u1112", "\u1161", "中", "😀", "x"]
    draw = np.random.default_rng(8)
    texts = ["", None, "\x7f", "", *("".join(draw.choice(signs, n)) for n in draw.integers(0, 12, 5000))]
    known = pieces.piece_model(model)
    ids, counts, starts = known.ids(pa.array(texts))
    ends = np.cumsum(counts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    for text, end, n in zip(texts, ends, counts):
        own = starts[end - n : end]
        assert (np.diff(own) >= 0).all() and (own <= len((text or "").encode())).all()
    mapped, origin = known.map.normalise("aﬁ中")
    assert (mapped, origin.tolist()) == ("afi中", [0, 1, 1, 4, 5, 6, 7])


def test_packing_leaves_no_gaps_and_wastes_little(documents):
    rows = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=64).collect()
    places = {}
    for r in rows:
        assert len(r.ids) == r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.piece_lengths(np.array([5, 64, 130]), 64)[1].tolist() == [5, 64, 2, 64, 64]


def test_chat_format_can_be_undone(spark):
    # Made-up turns; some texts and a role imitate the template's own marks.
    turns = [(1, 0, "system", None), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", r"é <\|x <|im_end|>"), (2, 0, "a\n<|b\\n", ""), (None, 0, "assistant", "中")]
    rows = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv, row in rows.items():
        own = [t for t in turns if t[0] == conv]
        assert chat.read_turns(row.text) == [(role, text or "") for _, _, role, text in own]
        assert [chat.unescaped(row.text[s.start : s.end]) for s in row.loss_spans] == [t or "" for _, _, role, t in own if role == "assistant"]


def test_page_text_keeps_the_layout():
    page = """<title>x</title><h1>A &amp; b</h1><p>One <b>two</b>
      three<br>four<p hidden>no<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>n<tr><td>Al<td>12</table><script>var a="</p>";</script>end"""
    assert html_text.html_to_text(page) == "A & b\n\nOne two three\nfour\n\n- a\n- b\n  3. x\n  4. y\n\nName  n\nAl    12\n\nend"
    assert html_text.html_to_text(None) == "" == html_text.html_to_text("<p>")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div title="a hidden gem">a</div><nav class="menu hidden md:flex">b</nav><i aria-hidden="true">c</i>', "a\nb\nc"),
        ("<p data-x='display:none'>a<p HIDDEN>b<p hidden=''>c<p style='color:red; Display : none'>d<p style='--display:none'>e", "a\n\ne"),
        ("<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</p><p hidden style='display:block'>d", "b\n\nd"),
        ("<p>x <math><mi>y</mi><mo>=</mo><mn>2</mn><annotation>z</annotation></math> <svg><title>t</title><desc>u</desc><text>v</text><text>w</text></svg>", "x y=2\nv\nw"),
        ("<p>a <textarea>b\n  c</textarea><select><option>d<option>e</select>f<object data=g>h</object><object>i</object>", "a\nb\n  c\nd\ne\nfi"),
    ],
)
def test_page_text_has_all_that_a_browser_shows(page, text):
    assert html_text.html_to_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<table><form><tr><td>a<td>b</tr><tr><td>c</form></table>d", "a  b\nc\n\nd"),
        ("x<table>s<tr><td>a</td>t<b>u</b></tr><tr hidden><td>no</tr><div>v<tr><td>b</table>", "xstu\nv\n\na\nb"),
        ("<table><td>a<td>b<tr><th>c<td><table><tr><td>d</table>e</table>", "a  b\nc  d e"),
        ("<center><table><caption>n<center><tr><td>a</center><tr><td>b</table>c</center>", "n\na\nb\n\nc"),
        ("<table><tr><td>a</td><table><tr><td>b</table>c", "a\n\nb\n\nc"),
        ("<tr>a<td>b", "ab"),
    ],
)
def test_no_text_of_a_table_is_lost(page, text):
    assert html_text.html_to_text(page) == text


@pytest.mark.parametrize("unit", ["<a ", '<a "', "<a '\"", "<!", "</a ", '<a x="', "<", '<a b="c" ', "<p title='\"' <i \""])
def test_time_for_a_broken_page_grows_with_its_length(unit):
    started = time.process_time()
    html_text.html_to_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 20  # hours, if each tag were followed to the end of the page


@pytest.mark.parametrize(("page", "text"), [
    ('a <b c="d>e</b> f', 'a <b c="d>e f'), ("1 < 2 <b>x</b> <i", "1 < 2 x <i"), ("a</b\">c", "ac"), ("a<!-- <b> --!>c", "a"), ("a<!x <b>c", "ac"), ("a<i<!-- b", "a<i"),
])
def test_tags_that_never_end_are_text(page, text):
    assert html_text.html_to_text(page) == text


def vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + draw.normal(size=8) * 0.05).tolist(), i % 2) for i in range(400)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [None] + [1.0] * 7, 1), (404, rows[0][1], None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 400


def test_near_vectors_equal_all_pairs(spark):
    table, n = vectors(spark)
    rows = {r.vec_id: r for r in table.collect()}
    x = np.array([rows[i].embedding for i in range(n)], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([rows[i].label for i in range(n)])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(n)) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(n))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(n, n + 5))


def test_a_large_group_does_not_hide_the_lost_links_of_small_ones():
    draw = np.random.default_rng(4)
    x = np.r_[draw.normal(size=32) + draw.normal(size=(700, 32)) * 0.01, np.repeat(draw.normal(size=(700, 32)), 2, 0) + draw.normal(size=(1400, 32)) * 0.01]
    x /= np.linalg.norm(x, axis=1)[:, None]
    graph = near_vectors.SmallWorld(x)
    ground = graph.layers[-1]
    ground[(ground >= 700) & (ground % 2 == 1)] = -1  # no way leads to one vector of each pair
    a, b = graph.links(x, 0.93, graph.audited_width(0.93, x[:0]))
    assert (np.bincount(a, minlength=len(x)) == (x @ x.T >= 0.93).sum(1)).all()


def test_the_graph_alone_finds_the_links(monkeypatch):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(3000, 32))
    x[1000:2000] = x[:1000] + draw.normal(size=(1000, 32)) * 0.1
    x[2950:] = x[2949] + draw.normal(size=(50, 32)) * 0.05
    x /= np.linalg.norm(x, axis=1)[:, None]
    for part in (x, x[900:1100], x[2800:]):
        graph = near_vectors.SmallWorld(part)
        width = graph.audited_width(0.93, part[:0])
        assert width <= graph.widest
        with monkeypatch.context() as patch:
            patch.setattr(graph, "scan", None)  # no exact comparison from here on
            a, b = graph.links(part, 0.93, width)
        linked = part @ part.T >= 0.93
        assert len({*zip(a[linked[a, b]], b[linked[a, b]])}) - len(part) >= 0.99 * (linked.sum() - len(part))


def test_near_vectors_meet_across_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 70)
    monkeypatch.setattr(near_vectors, "VISIT_ROWS", 90)
    test_near_vectors_equal_all_pairs(spark)


def test_top_k_is_exact(spark):
    from pyspark.sql import functions as F

    table, n = vectors(spark)
    good = [r for r in table.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    x, ids = np.floor(256 * np.array([r.embedding for r in good], float)), np.array([r.vec_id for r in good])
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        score = x @ x[i]
        score[i] = -np.inf
        want += [(ids[i], k + 1, ids[j], score[j]) for k, j in enumerate(np.lexsort((ids, -score))[:5])]
    assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_top_k_of_very_large_and_empty_vectors(spark):
    from pyspark.sql import functions as F

    rows = {0: [1.0, 2.0], 1: [1e8, -3.5], 2: [], 3: [-1e8, 0.25], 4: [3.0], 5: [1e300, 0.0]}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    values = {i: [int(np.floor(np.clip(256 * x, -(2.0**60), 2.0**60))) for x in v] for i, v in rows.items()}
    want = []
    for q, v in values.items():
        scores = [(max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(v, w)))), i) for i, w in values.items() if i != q]
        want += [(q, k, i, s) for k, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1])), 1)]
    assert sorted(map(tuple, topk.top_k(table, F.lit(True)).collect())) == sorted(want)


def test_toxicity_takes_time_in_proportion_to_the_text():
    import time

    grammar, seconds = toxicity.Grammar(["idiot"]), []
    for n in (20_000, 200_000):
        start = time.process_time()
        assert grammar.clauses("an idiot. " * n)[1] == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 30 * seconds[0]


def test_clauses_tell_aimed_negated_and_reported_insults_apart():
    grammar = toxicity.Grammar(["idiot"])
    kinds = lambda text: [k for k, n in zip(toxicity.MATCHES, grammar.clauses(text)) if n]
    assert kinds("you are an idiot") == ["aimed insult"]
    assert kinds("an idiot wrote this") == ["insult"]
    assert kinds("you are not an idiot") == ["negated"]
    assert kinds("she said you are an idiot. fine") == ["reported"]
    assert kinds("we will hurt you") == ["aimed threat"]
    assert kinds("we will never hurt you") == ["negated"]
    assert kinds("it may hurt") == [] == kinds(None)
    assert grammar.score("") < 0.5 < grammar.score("you idiot, you idiot")


def test_toxicity_holds_on_unseen_documents(spark, sf001):
    from pyspark.sql import functions as F

    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 3 == 0
    scores = toxicity.score_toxicity(documents, toxicity.fit_grammar(documents, labels, ~unseen))
    rows = scores.join(labels, "doc_id").where(unseen).collect()
    assert scores.count() == documents.count()
    right = [(r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in rows]
    assert sum(right) / len(right) > 0.9


def test_pipeline_runs_on_columns_with_any_name(spark, scratch, monkeypatch):
    """All four stages, with columns named as the stages name their own, and a name with a dot."""
    import corpus_pipeline

    passage = made_up_text(5, 120)
    texts = [made_up_text(i, 150) for i in range(20, 26)]
    texts += [texts[0] + " end", passage + texts[1][:300], made_up_text(31, 99) + passage, "you idiot, you idiot, you idiot", None, ""]
    rows = [(i, t, "a", i, i, "b", [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, row long, _row long, copy string, spans array<int>")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit_grammar", lambda *_: toxicity.Grammar(["idiot"]))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c for c in ("doc_id", "text", "a.b", "row", "_row", "copy", "spans")]
        kept = {r.doc_id: r for r in docs.collect()}
        assert set(kept) == {i for i in range(12) if i != 9 and (name == "toxicity" or i != 6)}
        assert all((r["a.b"], r.row, r["_row"], r.copy, r.spans) == ("a", i, i, "b", [i]) for i, r in kept.items())
    assert passage[10:-10] not in kept[7].text and kept[2].text == texts[2] and kept[10].text is None
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept)
    assert corpus_pipeline.STAGES[1][1](spark, docs.limit(0), scratch).count() == 0
