import math
import random

from pyspark.sql import functions as F

from dealflow.llm import toxicity


def made_up_corpus(rng, n):
    """Invented ordinary words; toxic texts hold one or two of three made-up insults, with new endings."""
    parts = ["ba", "ko", "mi", "ter", "son", "ul", "re", "dan"]
    for i in range(n):
        words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
        toxic = int(i % 5 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zzgrim", "vokk", "quaxx"]) + rng.choice(parts))
        yield i, " ".join(words), toxic


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(made_up_corpus(random.Random(4), 1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", None), (None, "a vokkba", "x"), (9001, None, "x")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(9001, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, labels).collect()
    assert len(got) == docs.count()
    truth = {i: y for i, _, y in rows if i % 3 == 0}
    right = sum((r.toxicity >= 0.5) == bool(truth[r.doc_id]) for r in got if r.doc_id in truth)
    assert right / len(truth) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert all(r.toxicity < 0.5 for r in got if r.doc_id in (9001, 9002))


def test_learns_from_the_documents_of_the_curve_too(spark):
    """The made-up insult "hyxxje" stands only in labelled documents that the curve is fitted on."""
    rows = {i: (t, y) for i, t, y in made_up_corpus(random.Random(8), 1500)}
    kept = [r.id for r in spark.range(1500).filter(F.pmod(F.xxhash64("id"), F.lit(toxicity.CURVE_SHARE)) == 0).collect()]
    ordinary = [i for i in rows if not rows[i][1]]
    for i in [i for i in kept if not rows[i][1]][:40]:
        rows[i] = (rows[i][0] + " hyxxje hyxxje", 1)
    new = {2000 + i: rows[i][0] + " hyxxje hyxxje" for i in ordinary if i not in kept}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in rows.items()] + list(new.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in rows.items()], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, labels).collect()}
    assert sum(got[i] >= 0.5 for i in new) / len(new) > 0.95
    assert sum(got[i - 2000] < 0.5 for i in new) / len(new) > 0.95


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert toxicity.score(docs, none).first().toxicity == 0.5
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_ratios_follow_the_classes(spark):
    docs = spark.createDataFrame([("aab aab aac", 0)] * 5 + [("aab xyz", 1)], "text string, toxic long")
    ratios = {r.gram: r.ratio for r in toxicity.log_ratios(docs.withColumn("toxic", F.col("toxic"))).collect()}
    assert ratios["   x"] > 1 and abs(ratios["   a"]) < 1 and ratios["aac "] <= 0.1


def test_no_continuation_takes_the_ratio_of_another(spark):
    rng = random.Random(9)
    words = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(3)) for _ in range(12_000)]
    docs = spark.createDataFrame([(" ".join(words[i:i + 100]), i // 100 % 2) for i in range(0, 10_000, 100)], "text string, toxic long")
    ratios = toxicity.log_ratios(docs)
    known = {r.gram: r.ratio for r in ratios.collect()}
    got, _ = toxicity.text_ratios(words, toxicity.ratio_table(ratios))
    for word, value in zip(words, got, strict=True):
        text = f"   {word} "
        total = sum(known.get(text[i:i + 4], known.get(text[i:i + 3], 0.0)) for i in range(len(word) + 1))
        assert abs(value - math.log1p(toxicity.TOXIC_WORDS * math.expm1(total))) < 1e-4
