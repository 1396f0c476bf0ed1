"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learnt from the documents labelled toxic, the other from the rest.
Both predict each character of a word from the three before it, with absolute
discounting, and both back off to one shared distribution: continuation counts
(in how many contexts a character follows) over all labelled documents. Rare and
unseen expressions are thus judged by the parts that they share with known ones.
Where neither class has seen a continuation the shared part cancels out, so the
difference of the two log-likelihoods needs one number per seen continuation and
one per context. Toxic texts are mostly ordinary language, so a word's toxic
likelihood mixes both models; ordinary words then hardly count against toxic ones.
A document's score is the summed difference per character, turned into a
probability by a logistic curve.

The counts behind the scores cover every labelled document. The curve is fitted
beforehand, on documents that are left out of a first count. The numbers go to the
workers as a sorted table with a row for each continuation and context, however many
there are, so none takes the number of another.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import WORD_SPACE
from dealflow.session import materialize

CONTEXT = 3
DISCOUNT = 0.75
#: Share of a toxic text's words that come from the toxic model; the others are ordinary language.
TOXIC_WORDS = 0.02
#: One in so many labelled documents is kept from the first counts, to fit the logistic curve.
CURVE_SHARE = 5
#: Most documents used to fit the logistic curve: those with the smallest hashes.
CURVE_DOCS = 20_000
#: Factors of the hash of a continuation's characters; sums stay below 2**63.
FACTORS = (180_143_985_094, 97_860_141_787, 211_106_232_533, 134_987_641_553)


#: Hashes of continuations and contexts in rising order, and their log-likelihood ratios.
Ratios = tuple[np.ndarray, np.ndarray]


def _hash(gram: Column) -> Column:
    return sum((F.ascii(F.substring(gram, i + 1, 1)).cast("bigint") * f for i, f in enumerate(FACTORS)), F.lit(0).cast("bigint"))


def log_ratios(docs: DataFrame) -> DataFrame:
    """(gram, ratio, seen): log P(toxic model) - log P(ordinary model) for every seen
    continuation (context and character) and every context (for characters that
    never followed it), from ``docs`` (text, toxic 0/1)."""
    words = (docs.select("toxic", F.explode(F.split(F.lower("text"), WORD_SPACE)).alias("word")).filter("word <> ''")
             .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")))
    padded = F.concat(F.lit(" " * CONTEXT), "word", F.lit(" "))
    grams = (words.select("t", "o", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))).alias("gram"))
             .groupBy("gram").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
             .withColumn("context", F.substring("gram", 1, CONTEXT)).withColumn("next", F.substring("gram", CONTEXT + 1, 1)))
    grams = materialize(grams.withColumn("near", F.substring("context", CONTEXT - 1, 2)))

    # The shared distribution: in how many contexts a character follows the last two characters, and follows at all.
    follows = grams.groupBy("near", "next").agg(F.count(F.lit(1)).alias("n"))
    near = follows.groupBy("near").agg(F.sum("n").alias("near_n"), F.count(F.lit(1)).alias("near_types"))
    single = follows.groupBy("next").agg(F.count(F.lit(1)).alias("k"))
    total = single.agg(F.sum("k").alias("all_k"))
    base = single.crossJoin(F.broadcast(total)).select("next", (F.col("k") / F.col("all_k")).alias("base"))
    shared = follows.join(near, "near").join(base, "next").select(
        "near", "next", ((F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("near_types") * F.col("base")) / F.col("near_n")).alias("shared"))

    contexts = grams.groupBy("context").agg(
        *(f(c).alias(f"{name}_{k}") for k, c in (("t", F.col("t")), ("o", F.col("o")), ("both", F.col("t") + F.col("o")))
          for name, f in (("all", F.sum), ("held", lambda c: F.sum(F.least(c, F.lit(DISCOUNT)))))))

    def weight(k: str) -> Column:  # of the distribution below: what discounting has taken from the counts
        return F.when(F.col(f"all_{k}") > 0, F.col(f"held_{k}") / F.col(f"all_{k}")).otherwise(1.0)

    def chance(k: str, count: Column, below: Column) -> Column:
        own = F.when(F.col(f"all_{k}") > 0, F.greatest(count - DISCOUNT, F.lit(0.0)) / F.col(f"all_{k}")).otherwise(0.0)
        return own + weight(k) * below

    seen = (grams.join(contexts, "context").join(shared, ["near", "next"])
            .withColumn("both", chance("both", F.col("t") + F.col("o"), F.col("shared")))
            .select("gram", F.log(chance("t", F.col("t"), F.col("both")) / chance("o", F.col("o"), F.col("both"))).alias("ratio"),
                    (F.col("t") + F.col("o")).alias("seen")))
    return seen.unionByName(contexts.select(
        F.col("context").alias("gram"), F.log(weight("t") / weight("o")).alias("ratio"), F.col("all_both").alias("seen")))


def ratio_table(ratios: DataFrame) -> Ratios:
    """The result of ``log_ratios`` as the workers look it up."""
    rows = (ratios.groupBy(_hash(F.col("gram")).alias("hash"))
            .agg((F.sum(F.col("ratio") * F.col("seen")) / F.sum("seen")).cast("float").alias("ratio")).toArrow())
    hashes, values = (rows.column(c).to_numpy() for c in ("hash", "ratio"))
    order = np.argsort(hashes)
    # The last row is larger than any hash, so that every search ends at a row.
    return np.r_[hashes[order], np.iinfo(np.int64).max], np.r_[values[order], np.float32(np.nan)]


def _find(hashes: np.ndarray, ratios: Ratios) -> np.ndarray:
    """The ratio of each hash; NaN where there is none."""
    at = np.searchsorted(ratios[0], hashes)
    return np.where(ratios[0][at] == hashes, ratios[1][at], np.float32(np.nan))


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def _word_ratios(words: list[str], ratios: Ratios) -> tuple[np.ndarray, np.ndarray]:
    """Each word's summed log ratio, and its number of predicted characters."""
    pad = " " * CONTEXT
    chars = np.frombuffer((pad + (" " + pad).join(words) + " ").encode("utf-32-le"), "<u4").astype(np.int64)
    n = len(chars) - CONTEXT
    context = functools.reduce(np.add, (chars[i:i + n] * FACTORS[i] for i in range(CONTEXT)))
    value = _find(context + chars[CONTEXT:] * FACTORS[CONTEXT], ratios)
    missing = np.flatnonzero(np.isnan(value))
    value[missing] = _find(context[missing], ratios)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    start = np.r_[0, np.cumsum(lengths + CONTEXT)[:-1]]
    # The characters of the padding are not predicted.
    value[np.flatnonzero((chars[CONTEXT:] == 32) & (chars[CONTEXT - 1:-1] == 32))] = 0
    total = np.add.reduceat(np.nan_to_num(value, copy=False).astype(np.float64), start)
    return np.log1p(TOXIC_WORDS * np.expm1(np.minimum(total, 50))), lengths


def text_ratios(texts: list[str | None], ratios: Ratios) -> tuple[np.ndarray, np.ndarray]:
    """For each text the log-likelihood difference and the number of characters."""
    numbers = _Numbers()
    total, chars = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    split = [np.fromiter(map(numbers.__getitem__, words := (t or "").lower().split()), np.int64, len(words)) for t in texts]
    if numbers:
        value, length = _word_ratios(list(numbers), ratios)
        for i, words in enumerate(split):
            total[i], chars[i] = value[words].sum(), length[words].sum()
    return total, chars


def features(total: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Per document: the difference per character, and per square root of the length,
    which tells how sure that difference is."""
    n = np.maximum(chars, 1)
    return np.c_[np.ones(len(n)), np.clip(200 * total / n, -50, 50), np.clip(5 * total / np.sqrt(n), -50, 50)]


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression."""
    if toxic.all() or not toxic.any():
        return np.array([0.0 if not len(toxic) else 20.0 if toxic.all() else -20.0, 0.0, 0.0])
    w = np.zeros(x.shape[1])
    keep = np.array([1e-6, 1e-2, 1e-2]) * len(x) ** 0.5
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (toxic - p) - keep * w)
        w += np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` with a last column ``toxicity`` (double, 0 to 1).

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0/1; null: no label).
    ``learn_from`` is a condition on doc_id that chooses the labelled documents to
    learn from. Null and empty texts get the score of a text without evidence.
    Labels that repeat count each time. Without labels the score is 0.5; with one
    class only, that class is certain.
    """
    spark = docs.sparkSession
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("bigint").alias("toxic"))
    if learn_from is not None:
        labels, known = labels.filter(learn_from), docs.filter(learn_from)
    else:
        known = docs
    known = known.select("doc_id", "text")
    # The curve must not see documents that its models know by heart, so it has models of its own.
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(CURVE_SHARE)) == 0
    others = spark.sparkContext.broadcast(ratio_table(log_ratios(
        known.filter(~for_curve).join(labels.filter(~for_curve).hint("shuffle_hash"), "doc_id"))))

    few = labels.filter(for_curve).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(CURVE_DOCS)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, chars = text_ratios(batch.column(0).to_pylist(), others.value)
            yield pa.record_batch([batch.column(1), pa.array(total), pa.array(chars)], names=["toxic", "total", "chars"])

    sample = (known.join(F.broadcast(few), "doc_id").select("text", "toxic")
              .mapInArrow(measure, "toxic bigint, total double, chars bigint").toArrow())
    total, chars, toxic = (sample.column(c).to_numpy() for c in ("total", "chars", "toxic"))
    curve = fit_curve(features(total, chars), toxic)
    others.unpersist()
    model = spark.sparkContext.broadcast(ratio_table(log_ratios(known.join(labels.hint("shuffle_hash"), "doc_id"))))
    at = docs.columns.index("text")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(*text_ratios(batch.column(at).to_pylist(), model.value)) @ curve
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))], names=[*batch.schema.names, "toxicity"])

    schema = docs.drop("toxicity").select("*", F.lit(0.0).alias("toxicity")).schema
    return docs.drop("toxicity").mapInArrow(apply, schema)
