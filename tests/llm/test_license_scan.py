import random
import re

from dealflow.llm import license_scan
from dealflow.llm.license_scan import NOTICES, PHRASES


def words_of(text: str) -> list[str]:
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", small)


def by_comparison(text: str) -> tuple[list[tuple[int, str]], dict[str, float]]:
    """Phrases at every word, and every notice against every line and paragraph."""
    words = words_of(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    held = {}
    for block in [*text.split("\n"), *re.split(r"\n(?:[^\S\n]*\n)+", text)]:
        for label, notice in NOTICES.items():
            of = set(words_of(notice))
            share = len(of & set(words_of(block))) / len(of)
            if share >= license_scan.CONTAINMENT:
                held[label] = max(share, held.get(label, 0))
    return places, held


def test_equals_comparison(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", "MIT  license, the mit-License; cc by. CC BY", "gnu general public", "café CC BY " * 2000]
    for i in range(300):
        notice = rng.choice(list(NOTICES.values())).split()
        for _ in range(rng.randrange(6)):  # words lost, changed or moved
            notice[rng.randrange(len(notice))] = rng.choice(["", "other", notice[0]])
        width = rng.choice([5, 12, 1000])
        lines = [" ".join(notice[j:j + width]) for j in range(0, len(notice), width)]
        texts.append("Some text before it.\n\n" * (i % 2) + "\n".join(lines) + "\n\nthe end" * (i % 3))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    assert len(found) == len(texts)
    hits = 0
    for i, text in enumerate(texts):
        places, held = by_comparison(text or "")
        assert found[i].n_words == len(words_of(text or ""))
        assert [tuple(p) for p in found[i].phrases] == places
        assert {n.label: n.containment for n in found[i].notices} == held
        hits += bool(held)
    assert 50 < hits < 300


def test_plain_text_holds_no_license_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "A license to use the software is not what this text is about."), (1, None)], "doc_id long, text string")
    assert [(r.phrases, r.notices) for r in license_scan.scan(docs).collect()] == [([], []), ([], [])]
    assert license_scan.scan(docs.limit(0)).count() == 0
