"""Toxicity scores from a grammar of clauses instead of a list of words.

Small weighted transducers, each reading what the one before wrote, are
composed into one machine: insults and threats are recognised, aimed ones are
told from others by their target, and negated or merely reported ones are set
apart. A document's score grows with the clauses that the machine matches.
The insults and the weights are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockline.llm.columns import packed, unpacked

#: Labelled documents that the grammar is fitted on, at most.
SAMPLE_ROWS = 12_000
#: An insult's share of toxic documents among those that hold it, and the least evidence (G statistic) for it.
PURITY, EVIDENCE = 0.8, 30.0
THRESHOLD = 0.7

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your u he she they him her them these those du dich dir ihr euch sie er tu te toi vous il elle ils elles tú usted ustedes él ella ellos ellas".split()
NEGATIONS = "not no never isn't aren't wasn't don't nor nicht kein keine keinen nie pas jamais aucun ni nunca jamás ningún".split()
REPORTS = "said says say wrote writes called told tells quoted quote reported sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó".split()
THREATS = "kill hurt destroy punch stab shoot strangle töten verletzen schlagen tuer frapper matar golpear".split()

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.;:!?\n]+")
MATCHES = ("aimed insult", "insult", "aimed threat", "negated", "reported")
#: Log-odds that each kind of clause starts from before labels speak.
PRIOR = np.array([-3.0, 4.0, 3.5, 3.0, 0.5, 0.5])

Rules = dict[tuple[int, str], tuple[int, str]]


def marker(word: str, reach: int, rewrite: dict[str, str]) -> Rules:
    """A transducer that, for `reach` words after `word`, rewrites symbols; all others pass. State: words still in reach."""
    rules: Rules = {}
    for left in range(reach + 1):
        for symbol in ("word", "target", "not", "report", "threat", *MATCHES):
            rules[left, symbol] = (max(0, left - 1), rewrite.get(symbol, symbol) if left else symbol)
        rules[left, word] = (reach, word)
    return rules


def compose(first: Rules, second: Rules) -> Rules:
    """The machine that feeds what `first` writes to `second`, with states numbered from 0."""
    number, waiting, out = {(0, 0): 0}, [(0, 0)], {}
    symbols = sorted({s for _, s in first})
    for a, b in waiting:
        for symbol in symbols:
            next_a, written = first[a, symbol]
            next_b, written = second[b, written]
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                waiting.append((next_a, next_b))
            out[number[a, b], symbol] = (number[next_a, next_b], written)
    return out


AIM = marker("target", 4, {"insult": "aimed insult", "threat": "aimed threat"})
STRIKE = marker("threat", 3, {"target": "aimed threat"})
NEGATE = marker("not", 3, {"insult": "negated", "aimed insult": "negated", "threat": "negated", "aimed threat": "negated"})
REPORT = marker("report", 12, {"insult": "reported", "aimed insult": "reported", "threat": "reported", "aimed threat": "reported"})
GRAMMAR = compose(compose(compose(AIM, STRIKE), NEGATE), REPORT)
CLASSES = {w: name for name, words in (("target", TARGETS), ("not", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for w in words}


class Grammar:
    """The composed machine with a learned lexicon of insult stems and learned clause weights."""

    def __init__(self, stems: list[str], weights: np.ndarray = PRIOR):
        self.stems, self.weights = tuple(stems), np.asarray(weights, float)
        words = [re.escape(s) for s in sorted(stems, key=len, reverse=True)] + [rf"{re.escape(t)}\b" for t in THREATS]
        self.candidate = re.compile(r"\b(?:" + "|".join(words) + ")")

    def clauses(self, text: str | None) -> np.ndarray:
        """How often the clauses of the whole text match each kind in MATCHES."""
        counts, end = np.zeros(len(MATCHES)), -1
        text = (text or "").lower()
        for found in self.candidate.finditer(text):
            if found.start() < end:
                continue  # in a clause already read
            begin = max((text.rfind(mark, max(end, 0), found.start()) for mark in ".;:!?\n"), default=-1) + 1
            stop = CLAUSE_END.search(text, found.start())
            end = stop.start() if stop else len(text)
            state, kinds = 0, []
            for word in WORD.findall(text, begin, end):
                symbol = CLASSES.get(word) or ("insult" if word.startswith(self.stems) else "word")
                state, written = GRAMMAR[state, symbol]
                kinds.append(written)
            counts += [kinds.count(kind) for kind in MATCHES]
        return counts

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-features(self.clauses(text)) @ self.weights)))


def features(clauses: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((*clauses.shape[:-1], 1)), np.log2(1 + clauses)], -1)


def insult_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Word beginnings that hardly occur outside toxic documents, the longest of equal evidence."""
    labels, marks = [], set()
    for text, label in zip(texts, toxic.tolist()):
        # Copies are no evidence of their own: leave out texts whose marks, the
        # lowest hashes of long words, were mostly seen before.
        words = set(WORD.findall(text.lower()))
        own = sorted(crc32(w.encode()) for w in words if len(w) > 7)[:6]
        if not own or sum(m in marks for m in own) * 2 < len(own):
            labels.append((words, label))
        marks.update(own)
    beginnings = lambda words: {w[:n] for w in words for n in range(3, min(len(w), 9) + 1)}
    bad: Counter[str] = Counter()
    for words in (w for w, label in labels if label):
        bad.update(beginnings(words))
    bad = Counter({s: n for s, n in bad.items() if n >= 4})
    clean: Counter[str] = Counter()
    for words in (w for w, label in labels if not label):
        clean.update(beginnings(words) & bad.keys())
    n_bad = max(1, sum(label for _, label in labels))
    share = n_bad / max(1, len(labels))
    chosen: list[str] = []
    for stem, a in sorted(bad.items(), key=lambda x: (-x[1], -len(x[0]), x[0])):
        b = clean[stem]
        evidence = 2 * (a * math.log(a / ((a + b) * share)) + (b * math.log(b / ((a + b) * (1 - share))) if b else 0))
        if a / (a + b) >= PURITY and evidence >= EVIDENCE and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def clause_weights(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on clause counts, held near PRIOR where labels say little."""
    x, w = features(counts), PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - (w - PRIOR)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope).clip(-1, 1)
    return w


def fit_grammar(documents: DataFrame, labels: DataFrame, is_training: Column | None = None) -> Grammar:
    """Learn insults and weights from at most SAMPLE_ROWS labelled documents, drawn by a hash of their ids.

    A document that any label row calls toxic counts as toxic. Rows without an
    id, label or text teach nothing; without any labelled row the closed word
    classes and PRIOR remain.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    known = known.where(is_training) if is_training is not None else known
    sample = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    # The sample's size is bounded above, so its ids may go to every task.
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts, toxic = table["text"].to_pylist(), table["toxic"].to_numpy().astype(int)
        stems = insult_stems(texts, toxic)
        grammar = Grammar(stems)
        weights = clause_weights(np.array([grammar.clauses(t) for t in texts]), toxic)
        return pa.table({"stems": pa.array([stems], pa.list_(pa.string())), "weights": pa.array([weights.tolist()])})

    learned = rows.groupBy().applyInArrow(learn, "stems array<string>, weights array<double>").first()
    return Grammar(learned["stems"], np.array(learned["weights"])) if learned else Grammar([])


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text, ...); a null text scores as an empty one."""
    stems, weights = list(grammar.stems), grammar.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(stems, weights)
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` whose text scores under `threshold`, with all their columns."""
    stems, weights, rows = list(grammar.stems), grammar.weights, packed(documents, ["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(stems, weights)
        for batch in batches:
            yield batch.filter(pa.array([own.score(t.as_py()) < threshold for t in batch.column("text")], pa.bool_()))

    return unpacked(rows.mapInArrow(run, rows.schema), documents.columns)
