"""Helpers the corpus operators share: stored intermediate tables, Arrow batches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import checkpoint_dir, materialize

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once as compressed Parquet under the shared checkpoint
    folder and read back, so that later passes neither recompute them nor depend
    on the executors that made them."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(path: str | None) -> str:
    """``path``, or the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def groups_by_key(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1 << 20) -> Iterator[dict[str, np.ndarray]]:
    """Columns of whole key groups from key-sorted batches of numbers, about
    ``least_rows`` rows at a time, so that no group is cut."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def columns(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(parts)
        return {n: table.column(n).to_numpy() for n in table.column_names}

    for batch in batches:
        if rows >= least_rows:
            data = columns(held)
            last = int(np.searchsorted(data[key], data[key][-1]))
            if last:
                yield {n: v[:last] for n, v in data.items()}
                held = [pa.record_batch([pa.array(v[last:]) for v in data.values()], names=list(data))]
                rows = held[0].num_rows
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield columns(held)


def bounded_groups(vectors: DataFrame, most_bytes: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The different rows of ``vectors`` (vec_id, vector array<bigint>, ...) in groups of about
    ``most_bytes`` at most, each of one vector length: its other columns, and its vectors.

    For query sets that every task compares with the rows it holds: a group of known size
    can be broadcast, however many queries there are.
    """
    vectors = stored(vectors.distinct().withColumn("dims", F.size("vector")))
    for size in vectors.groupBy("dims").count().filter("dims > 0").orderBy("dims").collect():
        groups = -(-size["count"] * size["dims"] * 8 // most_bytes)
        for group in range(groups):
            rows = vectors.filter((F.col("dims") == size["dims"]) & (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)) == group)).toArrow()
            if rows.num_rows:
                yield rows.drop(["vector", "dims"]), rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a long, b long, a <> b):
    one row (node, root) for every node but the roots, root the smallest node.

    Alternates two star steps. One hangs every larger neighbour on a node's
    smallest neighbour, the other does so with the smaller ones; after a number
    of steps that grows with the logarithm of the size only stars remain. Minima
    are pre-aggregated per task, and every step is checkpointed.
    """
    def tally(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = tally(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(low, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").filter("a <> b").distinct())
        edges = materialize(small)
        after = tally(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
