import random
import re
from collections import Counter

from dealflow.llm import quality_rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_the_plain_definitions(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "a b", "a a a", "a a a a", "a b c a b c a b", "x\nx\n\nx \n é#|>\x0b\x0c y"]
    texts += ["".join(rng.choice(["a", "b", "ü", "$", " ", " ", "\n"]) for _ in range(rng.randint(1, 120))) for _ in range(300)]
    texts.append("word " * 30_000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text[:80]
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert bool(r.failed_rules & quality_rules.mask(quality_rules.BASE)) == failed


def test_policies_and_ablation(spark):
    few, symbols = quality_rules.mask(("few_words",)), quality_rules.mask(("many_symbols",))
    entries = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,), (symbols,)], "failed_rules long")
    assert entries.filter(quality_rules.fails("v1")).count() == 3
    assert entries.filter(quality_rules.fails("v2")).count() == 4
    found = {r.rule: (r.failed, r.only_this_rule) for r in quality_rules.ablation(entries, "v2").collect()}
    assert found["few_words"] == (3, 2) and found["many_symbols"] == (2, 1) and found["shouting"] == (0, 0)
