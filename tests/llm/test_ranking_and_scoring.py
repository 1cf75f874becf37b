"""Ranked search, repeated stretches and the language model, against brute force on
texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contractlens.llm import language_model, lexical_search, repetition

WORDS = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", "  \n\t ", "!?", "one", "Zwei Wörter", "one", "É́ \U0001F600 x\x00y one", "one " * 9_000]


def documents(spark, texts):
    schema = "doc_id long, text string, score string, doc string, id string, block string, rank string, runs string"
    return spark.createDataFrame([(i, t, "s", "d", "i", "b", "r", "u") for i, t in enumerate(texts)], schema)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


# Ranked search


def ranked_by_hand(texts, items, k):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    held = [Counter(term.findall(lowered(t))) for t in texts]
    n, total = sum(bool(h) for h in held), sum(sum(h.values()) for h in held)
    df = Counter(t for h in held for t in h)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in enumerate(held):
            m = 50 + 50 * sum(counts.values()) * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(term.findall(lowered(text))) if counts[t]
            )
            scores += [(-score, doc)] if score else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k, block_terms", [(3, 200_000), (40, 6)])
def test_search_ranks_as_brute_force(spark, k, block_terms):
    rnd = random.Random(k)
    pool = ["".join(rnd.choices("abcdé1", k=rnd.randint(1, 3))) for _ in range(60)]
    texts = ODD + [" ".join(rnd.choices(pool, k=rnd.choice([1, 5, 40]))) for _ in range(150)]
    texts += [texts[20]] * 60 + [texts[20].upper() + "."]
    items = [(i, " ".join(rnd.choices(pool, k=9))) for i in range(12)] + [(90, texts[20]), (91, None), (92, "?!"), (93, "unseen"), (94, "ONE, one")]
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, score int")
    docs = documents(spark, texts).repartition(3)
    found = lexical_search.rank_documents(docs, queries, k=k, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(texts, items, k)


def test_search_without_rows_finds_nothing(spark):
    docs, items = documents(spark, ODD), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_small_shards_carry_the_best_on(spark):
    rnd = random.Random(7)
    texts = [" ".join(rnd.choices("abcdefgh", k=rnd.randint(1, 30))) for _ in range(200)]
    items = [(1, "a b c"), (2, "h")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        found = lexical_search.rank_documents(documents(spark, texts).coalesce(1), spark.createDataFrame(items, "item_id int, text string"), k=5)
        assert sorted(map(tuple, found.collect())) == ranked_by_hand(texts, items, 5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


# Repeated stretches


def runs_by_hand(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_texts(rnd, number):
    for _ in range(number):
        words = rnd.choices("abcdefghijklmnopqrst"[: rnd.choice([1, 2, 3, 20])], k=rnd.choice([0, 1, 12, 40, 120]))
        start, period = rnd.randint(0, len(words)), rnd.randint(1, max(1, len(words) // 4))
        if words and rnd.random() < 0.6:
            words = [w if i < start else words[min(len(words) - 1, start + (i - start) % period)] for i, w in enumerate(words)]
        yield rnd.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_against_brute_force(spark, least):
    texts = [*repeating_texts(random.Random(least), 300), *ODD[:-1]]
    found = {r.doc_id: r for r in repetition.collapse_repeats(documents(spark, texts), least_words=least).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = runs_by_hand(words, least)
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        kept = None if text is None else " ".join(w for j, w in enumerate(words) if j not in gone)
        row = found[i]
        assert (row.n_words, sorted(map(tuple, row.runs)), row.collapsed) == (len(words), runs, kept), text
        assert row.runs == sorted(row.runs, key=lambda r: (r.start, r.period))


def test_long_repetitive_text_keeps_one_period(spark):
    phrase = " ".join(f"w{i}" for i in range(700))
    row = repetition.collapse_repeats(documents(spark, [f"start {phrase} " + f"{phrase} " * 60])).first()
    assert [tuple(r) for r in row.runs] == [(1, 61 * 700, 700)] and row.collapsed == f"start {phrase}"
    assert repetition.collapse_repeats(documents(spark, []).select("doc_id", "text")).count() == 0


def test_extensions_across_many_places():
    rnd = np.random.default_rng(3)
    gap = [0] * repetition.COVER_OF
    text = np.concatenate([rnd.integers(1, 3, 90), np.tile([1, 2, 2], 30)])
    longest = repetition.CommonExtensions(np.array([*gap, *text, *gap]), np.ones(len(text) + 2 * len(gap), int))
    a, b = np.triu_indices(len(text), 1)
    expected = [next((n for n in range(len(text)) if j + n == len(text) or text[i + n] != text[j + n]), 0) for i, j in zip(a, b)]
    assert (longest(a + len(gap), b + len(gap)) == expected).all()


# Language model


@pytest.mark.parametrize("order, block_bytes", [(2, 16_000_000), (3, 500)])
def test_counts_of_the_language_model_by_hand(spark, order, block_bytes):
    rnd = random.Random(order)
    texts = ODD[:-1] + [" ".join(rnd.choices(["a", "B", "b", "c", "dd", "é"], k=rnd.randint(0, 12))) for _ in range(80)]
    learned = [i % 4 > 0 for i in range(len(texts))]
    tokens = [[*WORDS.findall(lowered(t)), None] for t in texts]
    grams = Counter()
    for t, learn in zip(tokens, learned):
        for k in range(1, order + 1):
            grams.update(tuple(["^"] * max(0, k - 1 - i) + t[max(0, i - k + 1) : i + 1]) for i in range(len(t)) if learn)
    docs = documents(spark, texts)
    counted = language_model.count_tokens_in_corpus(docs, F.col("doc_id") % 4 > 0, id_col="doc_id", text_col="text", order=order, block_bytes=block_bytes)
    rows = counted.collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    singles = {g: n for g, n in grams.items() if len(g) == 1}
    for r in rows:
        t = tokens[r.id]
        assert (r.learned, r.tokens, r.words) == (learned[r.id], sum(singles.values()), len(singles))
        for k in range(1, order + 1):
            mine = [tuple(["^"] * max(0, k - 1 - i) + t[max(0, i - k + 1) : i + 1]) for i in range(len(t))]
            assert r[f"all_{k}"] == [grams[g] for g in mine] and r[f"own_{k}"] == [Counter(mine)[g] for g in mine]

    base = {i: sum(math.log10((grams[(w,)] + 0.1) / (sum(singles.values()) + 0.1 * (len(singles) + 1))) for w in t) for i, t in enumerate(tokens)}
    for r in language_model.score_texts(docs, F.col("doc_id") % 4 > 0, order=order, block_bytes=block_bytes).collect():
        assert r.base_score == pytest.approx(base[r.doc_id]) and r.n_tokens == len(tokens[r.doc_id])
        assert r.n_known == sum(grams[(w,)] > 0 for w in tokens[r.doc_id]) and r.train_tokens == sum(singles.values())
        assert r.score < 0


def test_model_gains_from_the_word_before(spark):
    """Words made up to follow each other by habit: only one in ten breaks it."""
    rnd = random.Random(5)
    follows = {w: rnd.choices("abcdefghij", k=2) for w in "abcdefghij"}
    texts = []
    for _ in range(400):
        words = [rnd.choice("abcdefghij")]
        while len(words) < 20:
            words.append(rnd.choice(follows[words[-1]]) if rnd.random() < 0.9 else rnd.choice("abcdefghij"))
        texts.append(" ".join(words))
    docs, learned = documents(spark, texts), F.col("doc_id") % 5 > 0
    held_out = [r for r in language_model.score_texts(docs, learned).collect() if not r.learned]
    assert len(held_out) == 80 and sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)

    estimated = language_model.estimated_texts(docs, learned, id_col="doc_id", text_col="text", order=2, block_bytes=5_000)
    weights = language_model.learn_weights(estimated, 2)
    assert weights.sum(axis=1) == pytest.approx(1)
    assert weights[10, 0] > 0.8  # Contexts seen 512 times or more: the word before tells most.


def test_model_without_documents_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    assert [(r.score, r.base_score, r.n_known) for r in language_model.score_texts(docs, F.lit(False)).collect()] == [(0, 0, 0)] * 2
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
