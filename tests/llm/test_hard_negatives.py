import math
import random

import numpy as np
import pytest

from dealflow.llm import hard_negatives


def by_comparison(rows: dict[int, tuple[list[int], int]], anchors: list[int]) -> set[tuple[int, ...]]:
    out = set()
    for a in anchors:
        vector, label = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (v, _) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if rows[i][1] == label][:5]:
            near = [(-s, i) for s, i in scores if rows[i][1] != label and 80 * p <= -100 * s <= 100 * p][:5]
            out |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("dims", [16, 70])
def test_equals_comparison_with_ties_and_odd_rows(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", 2000)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    rng = random.Random(dims)
    middle = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(4)]
    vectors = {i: ([x + rng.gauss(0, 0.2) for x in middle[i % 4]], rng.randrange(3)) for i in range(600)}
    for i in range(100, 160):  # a third of one label's rows are one vector
        vectors[i] = (vectors[20][0], i % 3)
    odd = {1000: (None, 1), 1001: ([1.0] * (dims - 1) + [None], 1), 1002: ([float("nan")] * dims, 1), 1020: ([float("inf")] * dims, 1), 1040: ([1.0] * dims, None),
           1060: ([], 1)}
    table = spark.createDataFrame([(i, v, label, 0) for i, (v, label) in (vectors | odd).items()], "vec_id long, embedding array<float>, label int, score int")
    usable = hard_negatives.labelled_vectors(table)
    got = hard_negatives.mine(usable, usable.filter("vec_id % 20 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, (v, label) in vectors.items()}
    expected = by_comparison(rows, [i for i in rows if i % 20 == 0])
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) > 100
    assert set(found) == expected


def test_intervals_hold_the_exact_product():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (200, 100))
    exact = vectors[:9] @ vectors.T
    widths = []
    for lower, upper in hard_negatives.intervals(vectors[:9], hard_negatives.encode(vectors)):
        assert (lower <= exact).all() and (exact <= upper).all()
        widths.append((upper - lower).mean())
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[0] / 8


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    usable = hard_negatives.labelled_vectors(empty)
    assert hard_negatives.mine(usable, usable).count() == 0
