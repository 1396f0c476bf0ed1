"""Near-duplicate documents by SimHash, found through anchor points.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the document's word shingles. Documents link if their fingerprints
differ in at most three bits, and linked documents form a component.

Candidates come from a covering code. Each half of a fingerprint (32 bits) is one
free bit and 31 bits under the Hamming code, whose codewords, the anchors, lie
within distance 1 of every point. Of two fingerprints that differ in three bits or
fewer, one half differs in at most one bit. There the anchor nearest to one of
them lies within 1 + 1 bits of the other. So each fingerprint goes to its nearest
anchor and to every anchor within distance 2 (17 a half), and is compared only
with the fingerprints that meet it there. No link is lost, and none is capped.
Where very many meet, they are split into blocks and every two blocks are compared
in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import components, groups_by_key
from dealflow.session import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Most fingerprints of one anchor that are compared in one place, and most split
#: anchors that are broadcast; beyond that they are joined by a shuffle.
BLOCK = 1 << 13
MAX_BROADCAST_ANCHORS = 1_000_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed number; 0 for a text without words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(width)), strict=False))
    n = len(parts) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp long) of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.record_batch([batch.column(0), fps], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fp bigint")


def _half_anchors(fp: Column, half: int) -> Column:
    """The anchors within two bits of one half of a fingerprint."""
    x = F.shiftrightunsigned(fp, 32 * half).bitwiseAND(0xFFFFFFFF)
    # The parity checks: check k covers the positions 1..31 that have bit k set.
    masks = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
    syndrome = F.lit(0)
    for k, mask in enumerate(masks):
        syndrome = syndrome + F.bit_count(x.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    syndrome = syndrome.cast("int")
    # Flipping the positions i and i ^ syndrome gives a codeword; position 0 stands for no flip.
    bits = F.array(*(F.lit(b).cast("bigint") for b in [0, *(1 << p for p in range(31))]))

    def anchor(x: Column, home: Column) -> Column:
        return F.struct(x.bitwiseOR(F.lit(half << 32)).alias("anchor"), home.alias("home"))

    firsts = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: (i == 0) | (i < i.bitwiseXOR(syndrome)))
    same_bit = F.transform(firsts, lambda i: anchor(x.bitwiseXOR(bits[i]).bitwiseXOR(bits[i.bitwiseXOR(syndrome)]), i == 0))
    other_bit = anchor(x.bitwiseXOR(bits[syndrome]).bitwiseXOR(F.lit(1 << 31)), F.lit(False))
    return F.concat(same_bit, F.array(other_bit))


def _anchors(fp: Column) -> Column:
    """Array of (anchor long, home boolean): each half's nearest anchor and all
    others within two bits, the half's number in bit 32."""
    return F.concat(_half_anchors(fp, 0), _half_anchors(fp, 1))


def _comparisons(spread: DataFrame, block: int) -> DataFrame:
    """(place, fp, home): where each of the fingerprints ``spread`` (fp) is compared.

    An anchor with up to ``block`` fingerprints is one place. A larger one is a square
    of places: those at home there go to all places of their row, and all that
    meet them go to all places of their column, so each two still meet in one.
    """
    sent = spread.select("fp", F.explode(_anchors(F.col("fp"))).alias("to")).select("fp", "to.anchor", "to.home")
    large = materialize(sent.groupBy("anchor").count().filter(F.col("count") > block)
                        .select("anchor", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    sent = sent.join(broadcast_if_small(large, MAX_BROADCAST_ANCHORS), "anchor", "left")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    def place(row: Column, column: Column, home: bool) -> Column:
        return F.struct(F.xxhash64("anchor", row, column).alias("place"), F.lit(home).alias("home"))

    as_home = F.when(F.col("home"), F.transform(every, lambda i: place(own, i, True))).otherwise(F.array().cast("array<struct<place:bigint,home:boolean>>"))
    places = F.when(F.col("blocks").isNull(), F.array(F.struct(F.xxhash64("anchor").alias("place"), "home"))).otherwise(
        F.concat(as_home, F.transform(every, lambda i: place(i, own, False))))
    return sent.select("fp", F.explode(places).alias("at")).select("at.place", "fp", "at.home")


def _join_near(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each place; one edge (a, b) for each
    fingerprint that links, to the smallest one it is joined with here, however
    many pairs link."""
    for data in groups_by_key(batches, "place"):
        key, fp, home = data["place"], data["fp"].astype(np.int64), data["home"].astype(bool)
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[start, len(key)])
        nodes, node = np.unique(fp, return_inverse=True)
        label = np.arange(len(nodes))

        def unite(a: np.ndarray, b: np.ndarray, label: np.ndarray = label) -> None:
            while len(a):
                x, y = label[a], label[b]
                while True:  # to the roots
                    up, vp = label[x], label[y]
                    if (up == x).all() and (vp == y).all():
                        break
                    x, y = up, vp
                keep = x != y
                a, b, x, y = a[keep], b[keep], x[keep], y[keep]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))

        def near(i: np.ndarray, j: np.ndarray, home: np.ndarray = home, fp: np.ndarray = fp, node: np.ndarray = node) -> None:
            ok = (home[i] | home[j]) & (np.bitwise_count((fp[i] ^ fp[j]).view(np.uint64)) <= max_bits) & (node[i] != node[j])
            unite(node[i[ok]], node[j[ok]])

        few = size <= 64
        rest, left = start[few], size[few]
        for lag in range(1, int(left.max(initial=0))):
            rest, left = rest[left > lag], left[left > lag]
            spread = np.repeat(rest - np.r_[0, np.cumsum(left - lag)[:-1]], left - lag)
            i = spread + np.arange(len(spread))
            near(i, i + lag)
        for s, n in zip(start[~few], size[~few], strict=True):
            rows = np.arange(s, s + n)
            for h in rows[home[rows]]:
                near(np.full(n, h), rows)
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp long, component_id) of every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows give repeated rows. A null doc_id keeps its row and is never a
    component's id unless all of its members are null. ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the anchors cover at most 3 differing bits")
    fps = materialize(fingerprints(docs, words))
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    # Each fingerprint goes to 34 places: the few bytes of all are first spread over all tasks.
    spread = distinct.select("fp").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edges = (_comparisons(spread, BLOCK).repartition("place").sortWithinPartitions("place")
             .mapInArrow(lambda b: _join_near(b, max_bits), "a bigint, b bigint"))
    roots = components(edges)
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fp = materialize(grouped.join(smallest, "root").select("fp", "component_id"))
    return fps.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component the document with the
    smallest doc_id stays, with all its columns. Rows that share a doc_id are one
    document; rows without a doc_id stay."""
    gone = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
