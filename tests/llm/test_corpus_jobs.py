"""The corpus jobs as registered and the whole pipeline, on a small corpus made up for the
tests."""

import random
import zlib

import pytest

import corpus_pipeline
from contractlens.llm import queries

LETTERS = {"en": "aeothns", "de": "eüärgnz"}


def prose(rnd, words, letters):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rnd, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    item, passage = prose(rnd, 30, LETTERS["en"]), prose(rnd, 60, LETTERS["en"])
    rows = [(i, prose(rnd, 120, LETTERS[lang]), lang) for i in range(120) for lang in [("en", "de")[i % 2]]]
    rows += [(200, rows[0][1], "en"), (201, f"{rows[2][1]} {item}", "en"), (202, "12 34 !", None), (203, None, None)]
    rows += [(n, f"{prose(rnd, 90, LETTERS['en'])}\n{passage}\n{prose(rnd, 90, LETTERS['en'])}", "en") for n in (204, 205)]
    docs = spark.createDataFrame([(i, t, g, "s", len(t or "")) for i, t, g in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: t for i, t, _ in rows}, passage


def test_pipeline_stages_take_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, folder))
        assert after.columns == docs.columns
        docs, kept[name] = after, {r.doc_id: r.text for r in after.collect()}
    clean = set(range(1, 120))
    known, lines, distinct, unleaked = kept.values()
    assert set(known) == set(texts) - {202, 203}
    assert passage in lines[204] and passage not in lines[205]
    assert 0 in distinct and 200 not in distinct
    assert set(unleaked) == set(distinct) - {201}
    assert clean <= set(unleaked)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(unleaked)
    assert all(r.offset + r.length <= 4_096 for r in packed)


def test_folds_and_columns_of_learned_jobs(spark, corpus):
    folder, texts, _ = corpus
    found = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in found if r.doc_id < 120)
    assert {r.lang_pred for r in found if r.doc_id in (202, 203)} == {"und"}
    scored = queries.document_likelihoods(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scored} == {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    best = queries.best_documents(spark, folder).where("rank = 1").collect()
    assert [(r.item_id, r.doc_id) for r in best] == [(1, 201)]
