"""Removing every stretch of text that occurs more than once in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts at another
place, in the same document or another. Texts are compared as UTF-8 bytes.

Sorting every suffix of a corpus costs far more than finding the repeated ones. So
only sampled positions are gathered, chosen by the text itself: the smallest hash of a
half-length string within each window of ``LENGTH`` bytes. Equal windows have equal
minima, so neighbouring windows with one minimum form a stretch that is found again
wherever its text is repeated. Spark's external sort brings stretches with the same
minimum together. Stretches that are equal as a whole are repeated as a whole. Where
stretches with the same minimum differ, as they do at the ends of repeated passages,
each of their windows is compared on its own. What a task sees repeated among its own
texts it settles itself and passes on once, so frequent passages don't pile up in one place.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.common import stored

LENGTH = 400
#: Very long texts are hashed so many bytes at a time.
CHUNK = 1 << 20
#: Windows that a task compares among themselves before it passes them on.
WINDOWS = 1 << 20
#: The hash's base, odd and so invertible modulo 2**64, and the seed of the bytes' random values.
BASE = 0x9E3779B97F4A7C15
SEED = 20


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and the powers of the base and of its inverse."""
    values = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(CHUNK + LENGTH, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 2**64))]
    return values, powers[0], powers[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substring of a chunk of bytes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.r_[np.uint64(0), np.cumsum(values[data] * powers[:len(data)])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(x)
    blocks = np.r_[x, np.full(-n % width, np.uint64(2**64 - 1))].reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(first window, number of windows, their minimum, hash of the stretch's text,
    1 if the minimum stands at several places, so that the stretch may repeat itself)."""
    data = np.frombuffer(text, np.uint8)
    half = length // 2
    for at in range(0, len(data) - length + 1, CHUNK):
        hashes = Hashes(data[at:at + CHUNK + length - 1])
        each = hashes.all(half)
        low = sliding_min(each, length - half + 1)
        start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        count = np.diff(np.r_[start, len(low)])
        places, times = np.unique(each[each <= low.max()], return_counts=True)
        again = times[np.searchsorted(places, low[start])] > 1
        yield (start + at, count, low[start], hashes.of(start, start + count + length - 1) ^ count.astype(np.uint64), again.astype(np.int64))


def _first_and_repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it is the first of its kind, and whether there are more of it."""
    _, at, kind, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(keys), bool)
    first[at] = True
    return first, count[kind] > 1


def _compare_windows(text_hash: np.ndarray, start: np.ndarray, window: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
    """What others must know of these windows (in order of text and start), and the
    repeats found among them: (text_hash, start, window, n).

    n is 1 for a window to ask about and 0 for one that only counts. Neighbouring
    windows that are known to be repeated are one row with minus their number; its
    ``window`` is the text's hash, which no other row is meant to equal.
    """
    first, repeated = _first_and_repeated(window)
    asked = alone & ~repeated
    counts = first & ~asked
    known = np.flatnonzero(alone & repeated)
    new = np.flatnonzero(np.r_[True, (text_hash[known][1:] != text_hash[known][:-1]) | (start[known][1:] != start[known][:-1] + 1)][:len(known)])
    size = np.diff(np.r_[new, len(known)])
    known = known[new]
    none = np.zeros(counts.sum(), np.int64)
    return pa.record_batch([pa.array(np.concatenate(c)) for c in (
        (text_hash[asked], none, text_hash[known]), (start[asked], none, start[known]),
        (window[asked], window[counts], text_hash[known]), (np.ones(asked.sum(), np.int64), none, -size))], names=["text_hash", "start", "window", "n"])


def _compressed(texts: DataFrame) -> DataFrame:
    """``texts`` with their last column compressed, for a shuffle a third smaller."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.record_batch([*batch.columns[:-1], pa.array(map(pack, batch.columns[-1].to_pylist()), pa.binary())], names=batch.schema.names)

    return texts.mapInArrow(run, texts.schema)


def _repeated(texts: DataFrame, length: int) -> DataFrame:
    """(text_hash, runs array<(start, end)>): the bytes to remove from each text."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            keys = batch.column(0).to_pylist()
            times = Counter(keys)
            for key, text in dict(zip(keys, batch.column(1).to_pylist(), strict=True)).items():
                out += [(np.full(len(s[0]), key), *s, np.full(len(s[0]), times[key])) for s in stretches(text, length)]
            if out:
                key, start, n, low, whole, again, copies = (np.concatenate(c).view(np.int64) for c in zip(*out, strict=True))
                first, repeated = _first_and_repeated(whole)
                # The first of several equal stretches stands for them; the others are settled and meet nobody.
                settled = repeated & ~first
                columns = key, start, n, np.where(settled, key, low), np.where(settled, 0, whole), again * ~settled, copies + repeated
                yield pa.record_batch([pa.array(c) for c in columns], names=["text_hash", "start", "n", "low", "whole", "again", "copies"])

    found = texts.mapInArrow(sample, "text_hash bigint, start bigint, n bigint, low bigint, whole bigint, again bigint, copies bigint")
    same = Window.partitionBy("low", "whole")
    found = found.withColumn("copies", F.sum("copies").over(same)).withColumn(
        "number", F.row_number().over(same.orderBy("text_hash", "start"))).withColumn(
        "differ", (F.col("again") > 0) | (
            F.min("whole").over(Window.partitionBy("low")) != F.max("whole").over(Window.partitionBy("low"))))
    found = stored(found.filter("copies > 1 or differ").drop("low", "whole", "again"))

    # One stretch of each kind stands for its copies when single windows are compared.
    open_ends = found.filter("differ and number = 1").groupBy("text_hash").agg(
        F.collect_list(F.struct("start", "n", (F.col("copies") == 1).alias("alone"))).alias("parts"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0
        for batch in batches:
            for key, text, parts in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                data = np.frombuffer(unpack(text), np.uint8)
                for part in sorted(parts, key=lambda p: p["start"]):
                    hashes = Hashes(data[part["start"]:part["start"] + part["n"] + length - 1]).all(length)
                    n = len(hashes)
                    # Only windows that stand alone are asked about; the others just count.
                    held.append((np.full(n, key), part["start"] + np.arange(n), hashes.view(np.int64), np.full(n, part["alone"])))
                    rows += n
                    if rows >= WINDOWS:
                        yield _compare_windows(*map(np.concatenate, zip(*held, strict=True)))
                        held, rows = [], 0
        if held:
            yield _compare_windows(*map(np.concatenate, zip(*held, strict=True)))

    single = (_compressed(texts).join(open_ends.hint("shuffle_hash"), "text_hash").select("text_hash", "text", "parts")
              .mapInArrow(windows, "text_hash bigint, start bigint, window bigint, n bigint"))
    single = single.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("window"))).filter("n < 0 or (n = 1 and copies > 1)")
    runs = found.filter("copies > 1").select("text_hash", "start", "n").unionByName(single.select("text_hash", "start", F.abs("n").alias("n"))).select(
        "text_hash", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    return runs.groupBy("text_hash").agg(F.collect_set(F.struct("start", "end")).alias("runs"))


def merged(runs: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Overlapping and touching runs as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each of ``docs`` (doc_id, text, ...): doc_id, ``kept`` (the bytes left),
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.

    A null text is an empty one. Rows that repeat a text repeat its strings, so all of
    them lose them, the first included.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    runs = _repeated(texts.select("text_hash", "text").filter(F.octet_length("text") >= length), length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            kept, spans, before = [], [], np.zeros(batch.num_rows, np.int64)
            for i, (text, found) in enumerate(zip(map(unpack, batch.column(1).to_pylist()), batch.column(2).to_pylist(), strict=True)):
                before[i] = len(text)
                gone = merged(found)
                edges = [0, *(x for run in gone for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append(len(gone))
            sizes = np.array([len(t) for t in kept], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(before), pa.array(before - sizes), pa.array(spans, pa.int64()),
                                   pa.array([hashlib.sha256(t).hexdigest() for t in kept])],
                                  names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (_compressed(texts).join(runs.hint("shuffle_hash"), "text_hash", "left").select("doc_id", "text", "runs")
            .mapInArrow(cut, f"doc_id {id_kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
