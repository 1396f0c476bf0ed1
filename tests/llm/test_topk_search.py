import math
import random

import numpy as np

from dealflow.llm import topk_search


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(topk_search, "GROUP_BYTES", 1000)
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 0.3) for _ in range(16)] for i in range(600)}
    for i in range(60, 90):
        vectors[i] = vectors[50]
    odd = {900: None, 901: [1.0] * 15 + [None], 902: [float("nan")] * 16, 950: [float("inf")] * 16}
    table = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "id long, v array<float>, rank int")
    whole = topk_search.whole_vectors(table, "id", "v")
    got = {}
    for r in topk_search.top_k(whole, whole.filter("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    assert set(got) == {i for i in vectors if i % 50 == 0}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i) for i, v in exact.items() if i != q)[:5]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_repeated_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [3.0])], "id long, v array<double>")
    whole = topk_search.whole_vectors(table, "id", "v")
    got = topk_search.top_k(whole, whole.filter("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 2), (0, 2, 1), (0, 3, 1)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "id long, v array<double>")
    whole = topk_search.whole_vectors(table, "id", "v")
    assert [r.vec_id for r in topk_search.top_k(whole, whole.filter("vec_id = 0"), 5).orderBy("rank").collect()] == [1, 2]
    assert topk_search.top_k(whole.limit(0), whole.limit(0), 5).count() == 0
