"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit, stored with the
measurements it rests on. A policy is a named, versioned set of rules, that is, a bit
mask: applying one, comparing versions or asking what a rule alone removes are bit
operations on the ledger and never read the texts again. Only built-in functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import WORD_SPACE

#: The rules in the order of their bits: name, and the condition under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 3 * n_dup_lines > 2 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "5 * n_upper > 2 * word_chars and n_words >= 10",
    "many_exclamations": "5 * n_exclamations > n_words",
}
BASE = ("few_words", "repeated_words")
#: Versions of the policy: the rules that count.
POLICIES = {
    "v1": BASE,
    "v2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words, the number of words in three-word windows that occur twice
    or more, from ``windows``, the windows' hashes by position.

    Each step is a column of its own, so that it is computed once. Texts without a
    repeated window, most of them, have nulls after the first comparison.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = F.zip_with("sorted", F.slice("sorted", 2, F.size("sorted")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(places, lambda x: x.isNotNull())))))
    # A window's words count up to where the next repeated window begins.
    new = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("bigint"))


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failed_rules) of every row of ``docs`` (doc_id, text, ...).

    A null text is an empty one. Repeated rows give repeated rows.
    """
    words = F.filter(F.split("text", WORD_SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", words.alias("words"), lines.alias("lines"))
    # A window's hash is that of its three words; the arrays are zipped, so each step is linear.
    n = F.size("words")
    triples = F.arrays_zip(F.slice("words", 1, F.greatest(n - 2, F.lit(0))).alias("a"),
                           F.slice("words", 2, F.greatest(n - 2, F.lit(0))).alias("b"),
                           F.slice("words", 3, F.greatest(n - 2, F.lit(0))).alias("c"))
    rows = rows.select("*", F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])).alias("windows"))
    rows = _with_repeat_words(rows)
    joined = F.array_join("words", "")
    counted = rows.select(
        "doc_id", n.cast("bigint").alias("n_words"), F.length(joined).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("bigint").alias("n_upper"),
        (F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit("")))).cast("bigint").alias("n_exclamations"))
    bits = F.lit(0).cast("bigint")
    for i, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return counted.withColumn("failed_rules", bits)


def fails(policy: str | tuple[str, ...]) -> Column:
    """True for the ledger's documents that a policy (or a set of rules) rejects."""
    rules = POLICIES[policy] if isinstance(policy, str) else policy
    return F.col("failed_rules").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects,
    which are the ones that dropping the rule would let in."""
    rules = POLICIES[policy]
    within = F.col("failed_rules").bitwiseAND(F.lit(mask(rules)))
    patterns = entries.groupBy(within.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    bit = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("bigint").alias("bit")) for r in rules)))
    return (patterns.select("bits", "n", bit.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this_rule")))
