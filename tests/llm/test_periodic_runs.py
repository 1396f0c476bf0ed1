import random

import numpy as np

from dealflow.llm import periodic_runs


def by_comparison(words: list) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words one period apart for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_texts(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    texts = []
    for i in range(400):
        text = [rng.randrange(1 + i % 4) for _ in range(rng.randrange(100))]
        if text and i % 2:
            first = rng.randrange(len(text))
            period = rng.randrange(1, 2 + (len(text) - first) // 3)
            text[first:] = [text[first + j % period] for j in range(len(text) - first)]
            text += [rng.randrange(3) for _ in range(i % 3)]
        texts.append(text)
    return texts


def test_runs_equal_comparison(monkeypatch):
    texts = random_texts(5)
    assert periodic_runs.runs_of([np.array(t, np.int64) for t in texts]) == [by_comparison(t) for t in texts]
    # Blocks shorter than the periods, which then take several windows.
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", 4)
    assert periodic_runs.runs_of([np.array(t, np.int64) for t in texts]) == [by_comparison(t) for t in texts]


def test_long_periods_pass_through_several_transform_steps():
    rng = np.random.default_rng(2)
    text = np.r_[rng.integers(0, 50, 3000), np.resize(rng.integers(0, 50, 2500), 11000), [1, 2, 3]]
    runs = [r for r in periodic_runs.runs_of([text])[0] if r[2] > 100]
    assert [(n >= 11000, p) for _, n, p in runs] == [(True, 2500)]
    assert periodic_runs.runs_of([np.zeros(50_000, np.int64)]) == [[(0, 50_000, 1)]]


def test_find_runs_of_odd_documents(spark):
    texts = {1: None, 2: "", 3: " \n\t", 4: "so so so so so so it ends", 5: "a b c d e f a b", 6: "é x\n" * 40 + "y", 7: "no run here"}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(4, texts[4], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect()]
    four = (4, [(0, 6, 1)], "so it ends")
    assert sorted(got) == [(1, [], ""), (2, [], ""), (3, [], ""), four, four, (5, [], texts[5]),
                           (6, [(0, 80, 2)], "é x y"), (7, [], "no run here")]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
