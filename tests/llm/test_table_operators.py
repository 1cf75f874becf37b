"""The operators on pages and vectors, against brute force on rows made up for the tests."""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contractlens.llm import url_filters, vptree, warc

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("example.com", "/en/a", "allow"), ("-x.com", "/", "block"), ("org", "", "block"), ("a.org", "/b", "allow"),
]


def judged_by_hand(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, 0, None, "allow"))[2:])


@pytest.mark.parametrize("rules", [RULES, RULES[:1], []])
def test_url_rules_against_brute_force(spark, rules):
    rnd = random.Random(1)
    hosts = ["com", "example.com", "WWW.Example.com", "a.-x.com", "xcom", "de", "b.a.org", "org", "", "a..com", "x.net."]
    paths = ["", "/", "/en", "/en/", "/en/ab?x=/y", "/es/#/", "/b", "/bc/é", "?q", "#a://b/c"]
    urls = [f"http://{rnd.choice(hosts)}{rnd.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "a://b://c", "http://x.com/\n/y"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1)).withColumn("rule", F.lit(2))
    table = table.unionByName(table.where("page_id < 3"))
    result = url_filters.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in result.collect()]
    expected = [(i, *judged_by_hand(u, rules)) for i, u in [*enumerate(urls), *enumerate(urls[:3])]]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert url_filters.judge_urls(table.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def vector_rows(rnd, n):
    rows = [(i, [rnd.gauss(0, 1) for _ in range(4)]) for i in range(n)]
    rows += [(n + i, [1.0, 0.0, 0.0, 0.0]) for i in range(n)]
    return rows + [(-1, None), (-2, []), (-3, [0.0] * 4), (-4, [1.0, None, 0.0, 0.0]), (-5, [float("nan"), 1.0, 1.0, 1.0]), (-6, [1.0, 2.0])]


@pytest.mark.parametrize("batch_rows", [9, 10_000])
def test_exact_search_against_brute_force(spark, batch_rows, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch"))
    rows = vector_rows(random.Random(2), 300)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result = vptree.nearest(table, table.where("vec_id % 20 = 0 or vec_id < 0"), k=7, shard_rows=150).collect()
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if i >= 0}
    for q in (i for i in good if i % 20 == 0):
        expected = sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q)[:7]
        found = sorted((r["rank"], r.vec_id, r.score) for r in result if r.query_id == q)
        assert [(n, i) for n, i, _ in found] == [(n + 1, i) for n, (_, i) in enumerate(expected)]
        assert np.allclose([s for *_, s in found], [d for d, _ in expected], atol=1e-12)
    assert {r.query_id for r in result} == {i for i in good if i % 20 == 0}
    assert vptree.nearest(table.limit(0), table).count() == 0


def test_looser_pruning_keeps_most_neighbours():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8)) * 4
    points = centres[rng.integers(0, 20, 4_000)] + rng.normal(size=(4_000, 8))
    tree = vptree.VantageTree.build(np.arange(4_000), points)
    queries = np.arange(0, 4_000, 40)
    _, exact = tree.search(queries, points[queries], 10, 1.0)
    _, loose = tree.search(queries, points[queries], 10, 1.3)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, loose)]) >= 0.9


def test_archives_round_trip(spark, tmp_path):
    body = "<p>é</p>" * 40
    pages = [(5, "http://a/1", body), (3, "http://a/\n2", body), (9, None, body), (1, "http://b", None), (2, "http://b", ""), (4, "u", "short"),
             (6, "u", "short"), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 9), (8, "u", "y" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0)).repartition(3)
    written = warc.write_archives(table, str(tmp_path), archive_bytes=500)
    normalised = warc.normalise_archives(written)
    rows = {r.page_id: r for r in warc.read_archives(normalised).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), rows[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if html == body and page != 3 else ("response", None))
    for archive, index in normalised.collect():
        data, end = open(archive, "rb").read(), 0
        for offset, length, page in (line.split("\t") for line in open(index).read().splitlines()):
            assert int(offset) == end
            end += int(length)
            assert f"WARC-Record-ID: {page}".encode() in gzip.decompress(data[int(offset) : end])
        assert end == len(data)
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(table.limit(0), str(tmp_path)))).count() == 0
