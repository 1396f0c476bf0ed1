import hashlib
import random
from collections import Counter

import pytest

from dealflow.llm import substring_dedup


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("windows", [substring_dedup.WINDOWS, 50])
def test_equals_brute_force(spark, monkeypatch, windows):
    monkeypatch.setattr(substring_dedup, "CHUNK", 700)
    monkeypatch.setattr(substring_dedup, "WINDOWS", windows)
    substring_dedup._tables.cache_clear()
    rng = random.Random(8)

    def word(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [word(n) for n in (30, 60, 90, 300, 1500)]
    texts = [None, "", "short", "ab" * 200, "a" * 130, word(40), "ab" * 20]
    for _ in range(120):
        texts.append("".join(rng.choice([word(rng.randint(1, 120)), (s := rng.choice(shared))[rng.randrange(len(s) // 2):]]) for _ in range(rng.randint(1, 5))))
    texts += texts[20:24]
    # A third of all rows: copies of one text, exact and with an ending of their own.
    texts += [texts[30]] * 30 + [texts[31] + word(50) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(docs, 40).collect()}
    assert len(got) == len(texts)
    for i, (removed, spans, kept) in enumerate(plain(texts, 40)):
        r = got[i]
        assert (r.n_removed, r.n_spans, bytes(r.kept)) == (removed, spans, kept), i
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest() and r.n_bytes == len((texts[i] or "").encode())
    substring_dedup._tables.cache_clear()


def test_empty_table(spark):
    assert substring_dedup.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
