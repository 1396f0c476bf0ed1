"""Mining hard negatives for contrastive training from labelled embeddings.

An anchor's positives are the rows of its own label closest to it; the hard negatives
of a positive are the closest rows of other labels that score a little less than it.

Vectors are whole numbers (components times 256, rounded down) and are indexed once, in
shards of a bounded number of rows. The index turns every vector by a random rotation and
keeps a one-bit code, the signs of its components, with the length along the code that fits
best (its alignment). What the code leaves is turned again and coded likewise, a few times.
An anchor's product with a code is a handful of popcounts. What the codes leave of the
vector is known by its length, so Cauchy-Schwarz bounds the error of every estimate.
Rows whose interval cannot reach a result are left out; all others are scored exactly.

Anchors come in groups of a bounded size that every shard is searched for where it lies,
so neither side is shuffled, and only a few rows per anchor and shard leave a task.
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
SHARD_ROWS = 8192
#: Bytes of anchors that every shard is searched for at once.
GROUP_BYTES = 16 << 20
#: Anchors that a task compares at once.
BLOCK_ANCHORS = 16
CODES = 6
ANCHOR_BITS = 7
#: Codes are added until at most this share of the shard may still matter.
POSSIBLE_SHARE = 0.02
#: A hard negative scores at least this percentage of its positive, and at most all of it.
LEAST_PERCENT = 80
#: Rounding errors of the estimates stay far below this, and scores are whole numbers.
ROUNDING = 0.01


def labelled_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, label, vector array<bigint>) of the rows of ``table`` (vec_id, label,
    embedding, ...) whose label and vector are not null and hold only finite numbers."""
    v = F.col("embedding")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & fine).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


@functools.cache
def rotation(wide: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(wide).normal(size=(wide, wide)))[0]


def turned(vectors: np.ndarray) -> np.ndarray:
    """The vectors, filled up with zeros to whole words of 64 components, after a rotation."""
    missing = -vectors.shape[1] % 64
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, missing))) @ rotation(vectors.shape[1] + missing)


def _bits(rows: np.ndarray) -> np.ndarray:
    return np.packbits(rows, axis=1, bitorder="little").view("<u8")


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (level, row, word), their alignments (level, row), and the length of
    what is left of each vector after each code (level, row)."""
    left = vectors
    bits, alignments, rest = [], [], []
    for _ in range(CODES):
        left = turned(left)
        up = left >= 0
        alignment = np.abs(left).mean(axis=1)
        left = left - np.where(up, 1.0, -1.0) * alignment[:, None]
        bits.append(_bits(up))
        alignments.append(alignment)
        rest.append(np.sqrt((left * left).sum(axis=1)))
    return np.stack(bits), np.stack(alignments), np.stack(rest)


class Anchors:
    """A block of anchors, turned like the codes of one level and cut into bit planes."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = turned(vectors)
        self.low = self.vectors.min(axis=1, keepdims=True)
        self.step = np.maximum(self.vectors.max(axis=1, keepdims=True) - self.low, 1e-9) / (2**ANCHOR_BITS - 1)
        steps = np.rint((self.vectors - self.low) / self.step)
        rounded = self.low + steps * self.step
        self.planes = [_bits((steps.astype(np.int64) >> b & 1).astype(bool)) for b in range(ANCHOR_BITS)]
        self.total = rounded.sum(axis=1, keepdims=True)
        self.length = np.sqrt((self.vectors ** 2).sum(axis=1, keepdims=True))
        self.error = np.sqrt(((self.vectors - rounded) ** 2).sum(axis=1, keepdims=True))

    def along(self, code: np.ndarray) -> np.ndarray:
        """The products of the rounded anchors with a code of +1 and -1 for each row."""
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        steps = np.zeros((len(self.low), len(code)), np.uint32)
        for b, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                steps += np.left_shift(np.bitwise_count(plane[:, None, word] & code[None, :, word]), b, dtype=np.uint32)
        return 2 * (self.low * ones + self.step * steps) - self.total


def intervals(vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ever closer lower and upper bounds of each anchor's product with each coded row."""
    estimate, rounding = 0.0, ROUNDING
    for code, alignment, left in zip(*codes, strict=True):
        anchors = Anchors(vectors)
        vectors = anchors.vectors
        estimate = estimate + anchors.along(code) * alignment
        # A code of +1 and -1 is as long as the root of its components.
        rounding = rounding + anchors.error * (alignment * np.sqrt(64.0 * code.shape[1]))
        slack = anchors.length * left + rounding
        yield estimate - slack, estimate + slack


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of each row, as a column."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k, None]


def possible(anchors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], allowed: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
    """Whether a row may be among the ``k`` highest products of an anchor for one of its
    ranges (``least`` to ``most``, a column each); rows not ``allowed`` are left out."""
    enough = max(4 * k, int(POSSIBLE_SHARE * allowed.shape[1]))
    may = allowed
    for lower, upper in intervals(anchors, codes):
        may = np.zeros_like(allowed)
        for low, high in zip(least.T[:, :, None], most.T[:, :, None], strict=True):
            sure = np.where(allowed & (lower >= low) & (upper <= high), lower, -np.inf)
            may |= allowed & (upper >= np.maximum(low, _kth(sure, k))) & (lower <= high)
        if may.sum(axis=1).max(initial=0) <= enough:
            break
    return may


def _index(vectors: DataFrame) -> DataFrame:
    """Shards of about ``SHARD_ROWS`` rows of one vector length, with their codes."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))

    def pack(group: pa.Table) -> pa.Table:
        dims = group.column("dims")[0].as_py()
        data = group.column("vector").combine_chunks().flatten().to_numpy().astype("<i8").reshape(-1, dims)
        parts = [group.column("vec_id").to_numpy().astype("<i8"), group.column("label").to_numpy().astype("<i8"), data, *encode(data)]
        return pa.table([pa.array([dims], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                        names=["dims", "ids", "labels", "data", "bits", "alignments", "rest"])

    spread = vectors.withColumn("dims", F.size("vector")).filter("dims > 0").withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
    return spread.groupBy("shard", "dims").applyInArrow(
        pack, "dims int, ids binary, labels binary, data binary, bits binary, alignments binary, rest binary")


def _closest(index: DataFrame, group: dict[str, np.ndarray], ranges: tuple[np.ndarray, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """(anchor, range, rank, vec_id, score): the ``k`` highest scores of each range of each
    anchor of the group, among rows of its own label or of the others."""
    dims = group["vectors"].shape[1]
    shared = index.sparkSession.sparkContext.broadcast((group, ranges))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (least, most) = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                data = np.frombuffer(row["data"], "<i8").reshape(-1, dims)
                codes = (np.frombuffer(row["bits"], "<u8").reshape(CODES, len(ids), -1),
                         *(np.frombuffer(row[c], "<f8").reshape(CODES, len(ids)) for c in ("alignments", "rest")))
                out: list[tuple[np.ndarray, ...]] = []
                for at in range(0, len(anchors["ids"]), BLOCK_ANCHORS):
                    part = slice(at, at + BLOCK_ANCHORS)
                    equal = anchors["labels"][part, None] == labels
                    allowed = (equal if same_label else ~equal) & (anchors["ids"][part, None] != ids)
                    may = possible(anchors["vectors"][part], codes, allowed, least[part], most[part], k)
                    for i in np.flatnonzero(may.any(axis=1)):
                        rows = np.flatnonzero(may[i])
                        scores = data[rows] @ anchors["vectors"][at + i]
                        order = np.lexsort((ids[rows], -scores))
                        rows, scores = rows[order], scores[order]
                        for j, (low, high) in enumerate(zip(least[at + i], most[at + i], strict=True)):
                            best = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                            out.append((np.full(len(best), at + i), np.full(len(best), j), ids[rows[best]], scores[best]))
                if out:
                    yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)],
                                          names=["anchor", "range", "vec_id", "score"])

    found = index.filter(F.col("dims") == dims).select("ids", "labels", "data", "bits", "alignments", "rest").mapInArrow(
        search, "anchor bigint, range bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """(anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Both tables hold vec_id, label and vector (see ``labelled_vectors``); other columns are
    ignored. Each anchor has the first ``positives`` other rows of its label, and for each
    of them the first ``negatives`` rows of other labels that score ``LEAST_PERCENT`` to 100
    percent of it; fewer if there are fewer. Higher scores come first, ties by the smaller
    vec_id. Rows that repeat a vec_id are rows of their own, but never an anchor's partners
    when they share its id; repeated anchors count once. Only vectors of one length meet.
    """
    columns = ("vec_id", "label", "vector")
    index = stored(_index(vectors.select(*columns)))
    results = []
    for rows, whole in bounded_groups(anchors.select(*columns), GROUP_BYTES):
        group = {"ids": rows.column("vec_id").to_numpy(), "labels": rows.column("label").to_numpy(), "vectors": whole}
        everything = np.full((len(group["ids"]), 1), np.inf)
        close = _closest(index, group, (-everything, everything), True, positives).toArrow().to_pandas()
        anchor, place = close["anchor"].to_numpy(), close["rank"].to_numpy() - 1
        most = np.full((len(group["ids"]), positives), -np.inf)
        least = np.full(most.shape, np.inf)
        most[anchor, place] = close["score"]
        least[anchor, place] = np.where(close["score"] >= 0, -(-LEAST_PERCENT * close["score"] // 100), np.inf)
        found = _closest(index, group, (least, most), False, negatives)
        pairs = vectors.sparkSession.createDataFrame(pa.table({
            "anchor": anchor, "range": place.astype(np.int64), "anchor_id": group["ids"][anchor],
            "positive_id": close["vec_id"].to_numpy(), "positive_score": close["score"].to_numpy()}))
        results.append(stored(found.join(pairs, ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    if not results:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return functools.reduce(DataFrame.unionByName, results)
