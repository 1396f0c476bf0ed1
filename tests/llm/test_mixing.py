import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dealflow.llm import mixing


def corpus(spark, sizes):
    rows = [(1000 * k + i, " ".join(["w"] * (1 + i % 7)), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_token_count(spark):
    texts = [None, "", " ", "a", " a b\n", "a\t b  c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.token_count(F.col("text")).alias("n"))
    assert [r.n for r in df.collect()] == [0, 0, 0, 1, 2, 3]


def test_repetition_limit_is_met_and_every_document_used(spark):
    rows, docs = corpus(spark, {"big": 900, "mid": 200, "small": 40, None: 60})
    used = mixing.mix(docs, repetition_limit=2.5).collect()
    tokens, have = Counter(), Counter()
    for r in used:
        tokens[r.source] += r.tokens
    for _, text, source in rows:
        have[source] += len(text.split())
    uses = {s: tokens[s] / have[s] for s in have}
    assert abs(uses["big"] - 1) < 0.01 and abs(uses["small"] - 2.5) < 0.1
    assert {r.doc_id for r in used} == {i for i, *_ in rows}
    total = sum(tokens.values())
    weight = {r.source: r.weight for r in used}
    assert abs(sum(weight.values()) - 1) < 1e-9
    assert all(abs(tokens[s] / total - weight[s]) < 0.01 for s in weight)
    blocks = defaultdict(set)
    for r in used:
        assert r.doc_id not in blocks[r.source, r.block]
        blocks[r.source, r.block].add(r.doc_id)
    assert max(b for _, b in blocks) == 2


def test_entropy_and_budget(spark):
    _, docs = corpus(spark, {"a": 800, "b": 150, "c": 50})
    used = mixing.mix(docs, entropy=1.0, budget=2000).collect()
    weight = {r.source: r.weight for r in used}
    assert abs(-sum(w * math.log(w) for w in weight.values()) - 1.0) < 1e-3
    assert 2000 - 3 * 7 <= sum(r.tokens for r in used) <= 2000


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "s", 5), (2, "", None, 5), (3, "a b", "t", 5), (3, "a b", "t", 5), (None, "a", "t", 5)],
                                 "doc_id long, text string, source string, weight int")
    assert Counter(r.doc_id for r in mixing.mix(docs).collect()) == {1: 1, 2: 1, 3: 2, None: 1}
    assert mixing.mix(docs.limit(0)).count() == 0
