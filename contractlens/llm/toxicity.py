"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words, and beginnings of words, that occur far more often in
documents labelled toxic. Its terms form a trie. A word is looked up by running
the Levenshtein automaton of one edit over that trie: the states are the trie
nodes reachable with the edits spent so far, made as words need them, and most
words leave the last state after a few letters.

Each hit is judged in its context window. Hits between quotation marks count apart
from plain ones, since quoting abuse is not abuse, and so do hits with company.
A logistic model fitted on other labelled documents weighs these sums.

Defined cases: null, empty and wordless texts score like any text without hits;
unlabelled rows and null labels are not learned from; a document labelled both ways
counts as toxic; repeated rows get equal scores; without both labels to learn from
every score is the known share of toxic documents, or 0."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
STEM_CHARS = range(4, 8)
FUZZY_CHARS = 5
OPENING, CLOSING = "\"'“„«‘‹", "\"'”“»’›"


@dataclass
class Lexicon:
    """Weights by term; a term that ends in `*` fits all words that begin with it."""

    terms: dict[str, float]
    window: int = 8
    most: int = 1_000_000
    _known: dict[str, tuple[float, bool] | None] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, float] = {}
        for term, weight in self.terms.items():
            node = 0
            for c in term.removesuffix("*"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            if term.endswith("*"):
                self.stems[node] = weight
            else:
                self.words[node] = weight, len(term)
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.steps: dict[tuple[int, str], int] = {}
        self._number(frozenset({(0, 0)}))

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms, self.window, self.most)

    def _number(self, state: frozenset) -> int:
        """The state's number. A node reached without an edit also stands for its
        children with one: the word may lack a letter."""
        state |= {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _step(self, at: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[at]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        return self._number(frozenset(reached)) if reached else -1

    def match(self, word: str) -> tuple[float, bool] | None:
        """The weight of the best term, exact before misspelled, and if it is exact."""
        node = state = 0
        stem = 0.0
        for letter in word:
            if node >= 0 and (node := self.children[node].get(letter, -1)) in self.stems:
                stem = max(stem, self.stems[node])
            if state >= 0:
                key = state, letter
                if key not in self.steps:
                    self.steps[key] = self._step(state, letter)
                state = self.steps[key]
            elif node < 0:
                break
        else:
            if node in self.words or stem:
                return max(stem, self.words.get(node, (0.0, 0))[0]), True
            near = [self.words[n] for n, _ in (self.states[state] if state >= 0 else ()) if n in self.words]
            near = [weight for weight, length in near if length >= FUZZY_CHARS]
            return (max(near), False) if near else None
        return (stem, True) if stem else None

    def hit(self, token: str) -> tuple[float, bool] | None:
        """The best match among the words of a stretch without white space."""
        if token in self._known:
            return self._known[token]
        found = max(filter(None, map(self.match, WORD.findall(token.lower()))), default=None, key=lambda m: (m[1], m[0]))
        if len(self._known) >= self.most:
            self._known.clear()
            self._restart()
        self._known[token] = found
        return found

    def _restart(self) -> None:
        self.states, self.numbers, self.steps = [], {}, {}
        self._number(frozenset({(0, 0)}))

    def signs(self, text: str | None) -> list[float]:
        """What the model weighs: sums of plain exact, plain misspelled and quoted
        hits, their share of the words, and hits with another in their window."""
        tokens = (text or "").split()
        hits = [(i, *found) for i, token in enumerate(tokens) if (found := self.hit(token))]
        exact = near = quoted = company = 0.0
        for n, (i, weight, plain) in enumerate(hits):
            if self._quoted(tokens, i):
                quoted += weight
            elif plain:
                exact += weight
            else:
                near += weight
            beside = hits[max(0, n - 1) : n] + hits[n + 1 : n + 2]
            company += any(abs(i - j) <= self.window for j, _, _ in beside)
        return [math.log1p(x) for x in (exact, near, quoted, 100 * (exact + near) / max(20, len(tokens)), company)]

    def _quoted(self, tokens: list[str], i: int) -> bool:
        before = any(t[0] in OPENING for t in tokens[max(0, i - self.window) : i + 1])
        return before and any(t.rstrip(".,;:!?")[-1:] in CLOSING for t in tokens[i : i + self.window + 1] if t.rstrip(".,;:!?"))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        signs = np.array([[1.0, *self.lexicon.signs(t)] for t in texts]).reshape(-1, 6)
        return 1 / (1 + np.exp(-np.clip(signs @ self.weights, -30, 30)))


def learn_lexicon(labelled: DataFrame, *, least_odds: float = 8.0) -> Lexicon:
    """From rows `text` and `toxic` (0 or 1): terms in three toxic documents or more,
    and `least_odds` times likelier there. A beginning stands for the words it
    explains. `labelled` is a bounded sample, and so are its terms."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({})
    counts = labelled.mapInArrow(_term_counts, "term string, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    odds = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    kept = counts.where((F.col("bad") >= 3) & (odds >= least_odds)).select("term", F.log(odds).alias("weight"))
    return Lexicon({r["term"]: r["weight"] for r in sorted(kept.collect())})


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({w for w in words if len(w) >= 3} | {f"{w[:n]}*" for w in words for n in STEM_CHARS if len(w) > n})
        good, bad = counts
        terms = list(good | bad)
        columns = [terms, [bad[t] for t in terms], [good[t] for t in terms]]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["term", "bad", "good"])


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 6_000,
) -> ToxicityModel:
    """Learns from the documents that `labels` marks 0 or 1. About `sample_rows` of
    each label are read, chosen by a hash of their id: two thirds for the lexicon,
    the rest to fit the weights. That bounds the ids that are broadcast, so the
    texts stay where they are."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.create_map(*[F.lit(x) for k in (0, 1) for x in (k, min(1.0, sample_rows / max(1, sizes.get(k, 0))))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    chosen = marks.where(place < share[F.col("toxic")])
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = stored(sample)
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3))
    lexicon = learn_lexicon(sample.where(part < 2).select("text", "toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [[float(y), *shared.value.signs(t)] for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.record_batch([pa.array(signs, pa.list_(pa.float64()))], ["signs"])

    rows = sample.where(part == 2).select("text", "toxic").mapInArrow(read, "signs array<double>").collect()
    table = np.array([r["signs"] for r in rows]).reshape(-1, 6)
    known = sizes.get(1, 0) / max(1, sizes.get(0, 0) + sizes.get(1, 0))
    return ToxicityModel(lexicon, fit_logistic(table[:, 1:], table[:, 0], known))


def fit_logistic(signs: np.ndarray, labels: np.ndarray, known: float, penalty: float = 0.1) -> np.ndarray:
    """Intercept and weights by Newton's method. `known`, the share of label 1 among
    all rows, sets the intercept's start and corrects for uneven sampling."""
    start = math.log(max(known, 1e-9) / max(1 - known, 1e-9))
    weights = np.array([start, *np.zeros(signs.shape[1])])
    if not len(set(labels.tolist())) == 2:
        return weights
    rows = np.column_stack([np.ones(len(signs)), signs])
    rates = np.where(labels == 1, known / labels.mean(), (1 - known) / (1 - labels.mean()))
    ridge = np.diag([1e-6, *[penalty] * signs.shape[1]])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (rates * (labels - odds)) - ridge @ weights
        bend = (rows * (rates * odds * (1 - odds))[:, None]).T @ rows + ridge + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `score`, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist()))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
