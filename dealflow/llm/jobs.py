"""The corpus operators over landed tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (
    html_text, license_scan, line_dedup, mixing, packing, personal_data, quality_rules, simhash, substring_dedup, topk_search, toxicity,
)
from dealflow.llm.common import read_table


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def held_out() -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, read_table(spark, tables_dir, "labels"), learn_from=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences: where each piece lies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return packing.pack(docs).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of lines that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_blocks(docs)


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of a document in the mix that repeats small sources up to twice as often."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "source", "tokens", "weight", "block", "place")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's entry in the ledger of quality rules, and the newest policy's verdict."""
    entries = quality_rules.ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"), (~quality_rules.fails("v2")).alias("kept"), "failed_rules")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest others, by inner product, of every fiftieth embedding."""
    vectors = topk_search.whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings that the corpus repeats."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_strings(docs).drop("kept")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the strict formats."""
    found = personal_data.find(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.STRICT), F.sha2(personal_data.listed(strict), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where their phrases stand."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    named, quoted = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
