"""Exact top-k search by inner product over an impact-ordered index.

Vectors are whole numbers (components times 256, rounded down). They are indexed in
shards of a bounded number of vectors. A shard's postings, (vector, component) pairs
with a value, lie in segments of descending quantised impact: the first holds the
components whose size has the highest power of two, and so on. A query's scores grow
segment by segment, for all terms at once. After each segment the part of a score that
is still to come is bounded by the lengths of the query and of what is left of the
vector. A shard stops for a block of queries once those bounds leave too few vectors to
gain from going on, and never without them: every vector that could still belong to the
top k is rescored exactly.

Queries come in groups of a bounded size that every shard is searched for where it lies,
so neither side is shuffled, and only k rows per query and shard leave a task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.common import bounded_groups, stored

SCALE = 256
SHARD_VECTORS = 8192
#: Queries that a task compares at once, and bytes of queries that all shards are searched for.
BLOCK_QUERIES = 512
GROUP_BYTES = 16 << 20
#: Scoring stops when at most this share of the shard's vectors may still be in the top k.
POSSIBLE_SHARE = 0.02


def whole_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector array<bigint>) of the rows whose vectors are not null and hold
    only finite numbers. Vectors of another length than most never meet a query's."""
    v = F.col(vector_column)
    fine = v.isNotNull() & F.col(id_column).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(fine).select(F.col(id_column).cast("bigint").alias("vec_id"),
                                     F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _shards(rows: DataFrame) -> DataFrame:
    """Shards of about ``SHARD_VECTORS`` vectors of one length: (dims, ids, data)."""
    shards = max(1, -(-rows.count() // SHARD_VECTORS))

    def pack(group: pa.Table) -> pa.Table:
        flat = group.column("vector").combine_chunks().flatten().to_numpy().astype("<i8")
        return pa.table({"dims": pa.array([group.column("dims")[0].as_py()], pa.int32()),
                         "ids": pa.array([group.column("vec_id").to_numpy().astype("<i8").tobytes()], pa.binary()), "data": pa.array([flat.tobytes()], pa.binary())})

    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).withColumn("dims", F.size("vector"))
            .groupBy("shard", "dims").applyInArrow(pack, "dims int, ids binary, data binary"))


def segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The postings by descending impact: the components of each segment (others zero)
    and the length of what is left of each vector after it."""
    level = np.frexp(np.abs(vectors).astype(np.float64))[1]
    left = vectors.astype(np.float64)
    for impact in np.unique(level[level > 0])[::-1]:
        part = np.where(level == impact, left, 0.0)
        left = left - part
        yield part, np.sqrt((left * left).sum(axis=1))


def shard_top(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, exact scores) of each query's top k of a shard, and its ties."""
    scores = np.zeros((len(queries), len(vectors)))
    own = query_ids[:, None] == ids[None, :]
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    possible = ~own
    most = max(4 * k, int(POSSIBLE_SHARE * len(vectors)))
    for part, left in segments(vectors):
        scores += queries.astype(np.float64) @ part.T
        slack = lengths[:, None] * left[None, :] * (1 + 1e-9) + 1e-3
        surest = np.where(own, -np.inf, scores - slack)
        kth = np.partition(surest, -k, axis=1)[:, -k] if surest.shape[1] >= k else np.full(len(queries), -np.inf)
        possible = ~own & (scores + slack >= kth[:, None])
        if possible.sum(axis=1).max() <= most:
            break
    for q in range(len(queries)):
        at = np.flatnonzero(possible[q])
        exact = vectors[at] @ queries[q]
        order = np.lexsort((ids[at], -exact))[:k]
        yield q, ids[at[order]], exact[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score) of the k highest inner products of each of
    ``queries`` with ``vectors`` (both: vec_id, vector array<bigint>), the query's own
    vec_id left out, ties to the smaller vec_id; all of them if there are fewer.

    Rows that repeat a vec_id are vectors of their own; a query that is repeated is asked once.
    """
    shards = stored(_shards(vectors))
    results = []
    for rows, wanted in bounded_groups(queries.select("vec_id", "vector"), GROUP_BYTES):
        results.append(stored(_search(shards, rows.column("vec_id").to_numpy(), wanted, k)))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return functools.reduce(DataFrame.unionByName, results)


def _search(shards: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The top k of one group of queries, which is small enough to be broadcast."""
    dims = queries.shape[1]
    shared = shards.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, wanted = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, data = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["data"], "<i8").reshape(-1, dims)
                for at in range(0, len(numbers), BLOCK_QUERIES):
                    found = list(shard_top(data, ids, wanted[at:at + BLOCK_QUERIES], numbers[at:at + BLOCK_QUERIES], k))
                    yield pa.record_batch([
                        pa.array(np.concatenate([np.full(len(i), numbers[at + q]) for q, i, _ in found])),
                        pa.array(np.concatenate([np.full(len(i), at + q) for q, i, _ in found])),
                        pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for *_, s in found]))],
                        names=["query_id", "number", "vec_id", "score"])

    best = shards.filter(F.col("dims") == dims).select("ids", "data").mapInArrow(search, "query_id bigint, number bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
