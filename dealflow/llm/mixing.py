"""Temperature mixing: repeating small sources so that a corpus meets target weights.

A source's weight is its share of all tokens raised to an exponent between 0 and 1,
normalised. Bisection finds the exponent closest to 1 whose weights reach a target
entropy, or the flattest one that repeats no document more often than a limit. The
weights are then realised over a token budget: each source is used in blocks, each a
fresh permutation of its documents, and the last block ends where the source's part
of the budget does. Only DataFrame functions are used, and only totals of sources and
of ranges of a permutation are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.common import WORD_SPACE
from dealflow.session import broadcast_if_small, materialize

#: A document is used at most so many times for each time that the largest source's are.
REPETITION_LIMIT = 2.0
#: Exponents tried in one pass over the sources: five bisection steps at once.
TRIED = 31
PASSES = 4
#: Up to so many sources are sent to every task (a few MB); beyond, rows are shuffled by source.
MOST_SENT_SOURCES = 50_000
#: Ranges into which a source's permutation is cut to find where its budget ends.
RANGES = 1 << 14


def token_count(text: Column) -> Column:
    """Number of words; 0 for null and empty texts."""
    parts = F.split(text, WORD_SPACE)
    return F.coalesce(F.size(parts) - F.when(parts[0] == "", 1).otherwise(0)
                      - F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0), F.lit(0)).cast("bigint")


def exponent(sources: DataFrame, entropy: float | None = None, repetition_limit: float = REPETITION_LIMIT) -> float:
    """The exponent for ``sources`` (share > 0): the largest that reaches ``entropy``
    (in nats; the flattest mix if none does), else the smallest that keeps to the limit."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(TRIED + 2)]
        sums = []
        for i, a in enumerate(tried):
            power = F.pow("share", F.lit(a))
            if entropy is None:  # uses of a document, of the most against the least used source
                uses = F.pow("share", F.lit(a - 1))
                sums.append((F.max(uses) / F.min(uses) <= repetition_limit * (1 + 1e-12)).alias(f"ok{i}"))
            else:
                total = F.sum(power)
                sums.append((F.log(total) - a * F.sum(power * F.log("share")) / total >= entropy).alias(f"ok{i}"))
        ok = list(sources.agg(*sums).first())
        if entropy is None:
            at = next((i for i, x in enumerate(ok) if x), len(ok) - 1)
            if at == 0:
                return tried[0]
            low, high = tried[at - 1], tried[at]
        else:
            at = next((i for i in reversed(range(len(ok))) if ok[i]), 0)
            if at == len(ok) - 1:
                return tried[-1]
            low, high = tried[at], tried[at + 1]
    return high if entropy is None else low


def mix(docs: DataFrame, entropy: float | None = None, repetition_limit: float = REPETITION_LIMIT,
        budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) once for each use, with the last columns
    ``tokens``, ``weight`` (the source's), ``block`` (0, 1, ...) and ``place``, which
    orders the documents of a block.

    Without a ``budget`` in tokens the smallest one is taken that uses every document
    at least once. A block that the budget cuts stops before the document that would
    exceed it. Null sources are a source of their own. A document without tokens is
    used in every whole block of its source, or once if its source has no tokens.
    Repeated rows share their place and are used alike.
    """
    added = ("tokens", "weight", "block", "place")
    docs = docs.drop(*added).withColumn("tokens", token_count(F.col("text")))

    def place(block: Column) -> Column:
        return F.xxhash64(F.lit(seed), block.cast("int"), F.col("doc_id"), F.col("source"))

    sources = materialize(docs.groupBy("source").agg(F.sum("tokens").alias("source_tokens")))
    total = sources.agg(F.sum("source_tokens")).first()[0] or 0
    shares = sources.filter("source_tokens > 0").withColumn("share", F.col("source_tokens") / F.lit(float(total or 1)))
    a = exponent(shares, entropy, repetition_limit) if total else 1.0
    whole, least = shares.agg(F.sum(F.pow("share", F.lit(a))), F.min(F.pow("share", F.lit(a - 1)))).first()
    tokens = float(budget) if budget is not None else (total * whole / least if total else 0.0)
    # The part of a budget that a hair of rounding would take from a whole block is kept.
    plan = shares.withColumn("weight", F.pow("share", F.lit(a)) / F.lit(whole or 1.0)).withColumn(
        "uses", F.col("weight") * F.lit(tokens) / F.col("source_tokens") + 1e-9).select(
        F.col("source").alias("of"), "weight", "source_tokens", F.floor("uses").alias("blocks"),
        F.floor((F.col("uses") - F.floor("uses")) * F.col("source_tokens")).alias("rest"))
    plan = broadcast_if_small(materialize(plan), MOST_SENT_SOURCES)

    # Where the last block of each source ends: first the range of places, then the place.
    same = F.col("source").eqNullSafe(F.col("of"))
    last = docs.select("doc_id", "source", "tokens").join(plan, same).select(
        "of", "rest", "tokens", place(F.col("blocks")).alias("place")).groupBy("of", "rest", "place").agg(F.sum("tokens").alias("tokens"))
    last = materialize(last.withColumn("range", F.shiftright("place", 64 - RANGES.bit_length() + 1)))
    ranges = last.groupBy("of", "rest", "range").agg(F.sum("tokens").alias("n"))
    upto = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = ranges.withColumn("upto", F.sum("n").over(upto)).filter("upto > rest").groupBy("of").agg(
        F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("n")).alias("room"))).alias("cut")).select("of", "cut.*")
    cut = cut.withColumnRenamed("of", "cut_of")
    inside = last.join(cut, F.col("of").eqNullSafe(F.col("cut_of")) & (last["range"] == cut["range"])).select("of", "room", "place", "tokens")
    ends = (inside.withColumn("upto", F.sum("tokens").over(Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter("upto > room").groupBy("of").agg(F.min("place").alias("end")))
    ends = ends.withColumnRenamed("of", "end_of")
    plan = plan.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").select("of", "weight", "blocks", "end")
    plan = broadcast_if_small(materialize(plan), MOST_SENT_SOURCES)

    used = docs.join(plan, same, "left")
    whole_blocks = F.coalesce("blocks", F.lit(1))
    in_last = F.coalesce(place(F.col("blocks")) < F.col("end"), F.lit(False))
    times = whole_blocks + F.when(in_last, 1).otherwise(0)
    used = used.select(*docs.columns, F.coalesce("weight", F.lit(0.0)).alias("weight"), F.explode(
        F.when(times > 0, F.sequence(F.lit(0), times.cast("int") - 1))).alias("block"))
    return used.withColumn("place", place(F.col("block")))
