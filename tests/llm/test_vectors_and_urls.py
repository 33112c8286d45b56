"""Nearest vectors against brute force, and URL verdicts."""

import numpy as np
from pyspark.sql import functions as F

from fxroll.llm import url_filter, vector_graph
from fxroll.llm.queries import URL_RULES


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16))
    x[100:160] = x[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_graph.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, got in found.items():
        scores = (x * x[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:10]
        hits += len(set(best) & set(got))
    assert set(found) == set(range(0, 3000, 20))
    assert hits >= 0.95 * 10 * len(found)
    assert found[100] == list(range(101, 111)) or (x[100] @ x.T).argmax() not in range(100, 160)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = vector_graph.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 3), (0, 20), (20, 3), (20, 0)]
    assert vector_graph.nearest(table.limit(0), F.lit(True)).count() == 0


def test_rules_and_trees(spark):
    urls = ["http://EXAMPLE.com/en/1", "https://www.example.com/en/2?x", "http://a.b.com/x", "http://a.com", "http://x.net/es/1",
            "http://x.net/de/1", "http://xnet/es/1", None, "nothing", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, URL_RULES).collect()}
    assert [found[i].rule for i in range(10)] == ["example.com/en/", "www.example.com/en/", "com/", None, "net/es/", None, None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 4)] == ["block", "allow", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in found.values())
    assert (found[0].host, found[0].path, found[7].host, found[9].host) == ("example.com", "/en/1", "", "b:")
    assert url_filter.filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_queries_of_another_length_take_no_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(1, 8)] + [(20, [1.0]), (40, [2.0]), (60, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_graph.nearest(table, F.col("vec_id") % 20 == 0, k=2).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(60, 7, 8.0), (60, 6, 7.0)]


def test_few_urls_repeated_very_often(spark):
    url = F.when(F.col("id") % 2 == 0, "http://a.com/x").otherwise("http://b.net/fr/1")
    pages = spark.range(40_000).select(F.col("id").alias("page_id"), url.alias("url"), F.lit("kept").alias("blocked"))
    found = url_filter.filter_urls(pages, URL_RULES).groupBy("url", "verdict", "blocked").count().collect()
    assert {tuple(r) for r in found} == {("http://a.com/x", "allow", "kept", 20_000), ("http://b.net/fr/1", "block", "kept", 20_000)}
