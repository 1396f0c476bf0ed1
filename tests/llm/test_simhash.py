import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from dealflow.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps):
    """Smallest id reachable over pairs of fingerprints that differ in three bits or fewer."""
    root = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(fps, 2):
            if (fps[a] ^ fps[b]).bit_count() <= 3 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_fingerprint_equals_the_plain_definition():
    texts = [None, "", "  ", "one", "One two", "É one TWO\tthree\nfour five six", "a b c a b c a b c"]
    assert [simhash.fingerprint(t) % 2**64 for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("block", [simhash.BLOCK, 2])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for group in range(12):
        base = [rng.choice(words) for _ in range(220)]
        for _ in range(1 + group * 3):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts) + 1] = " ".join(copy)
    texts |= {900: None, 901: "", 902: "word", 903: "Word"}
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    fps = {i: plain_fingerprint(t) for i, t in texts.items()}
    root = plain_components(fps)
    assert got == {i: (fps[i], root[i]) for i in texts}
    assert len(set(root.values())) < len(texts)
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs).collect()}
    assert kept == set(root.values())


def test_every_fingerprint_within_three_bits_meets_at_an_anchor(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), i % 4):
            b ^= 1 << bit
        pairs.append([x - 2**64 if x >= 2**63 else x for x in (a, b)])
    df = spark.createDataFrame(pairs, "a long, b long").withColumn("x", simhash._anchors(F.col("a"))).withColumn("y", simhash._anchors(F.col("b")))
    homes = F.transform(F.filter("x", lambda s: s.home), lambda s: s.anchor)
    met = df.filter(F.arrays_overlap(homes, F.transform("y", lambda s: s.anchor)))
    assert met.count() == 500
    assert df.filter(F.size(F.array_distinct("x")) > 34).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
