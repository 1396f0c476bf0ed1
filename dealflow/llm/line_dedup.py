"""Removing passages of whole lines that an earlier document already has.

Documents that overlap are found through runs of lines just long enough to be deleted:
from each line the shortest run that starts there, and the shortest that ends there.
However common, each run leads to the earliest document that holds it (the smallest
doc_id), so a passage found in a thousand documents gives a thousand candidate pairs
and not a million, and every run in a later document is compared with a document that
has it. Each pair is
aligned by patience diff: lines that are unique in both and keep their order anchor
the alignment, and equal lines around them join it. Passages that stand more than once
or in another order do not align; they are looked up one by one in what is left, until
both have no block in common. Common blocks are then deleted from the later document;
the first document with a passage keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import stored

#: Fewest characters of a common block that is deleted; shorter ones are everyday lines.
BLOCK_CHARS = 100
#: An odd factor and its inverse modulo 2**64, for the hashes of runs.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def patience(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions of the lines that patience diff aligns, in order."""
    out = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {x: i for i, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        pairs = [(i, at[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in at]
        # The longest run of pairs that also rises in b, by piles.
        tops: list[int] = []
        piles: list[int] = []
        below: list[int] = []
        for k, (_, j) in enumerate(pairs):
            pile = bisect_left(tops, j)
            below.append(piles[pile - 1] if pile else -1)
            if pile == len(tops):
                tops.append(j)
                piles.append(k)
            else:
                tops[pile], piles[pile] = j, k
        k = piles[-1] if piles else -1
        right = (a1, b1)
        while k >= 0:
            i, j = pairs[k]
            todo.append((i + 1, right[0], j + 1, right[1]))
            out.append((i, j))
            right = (i, j)
            k = below[k]
        if piles:
            todo.append((a0, right[0], b0, right[1]))
    return sorted(out)


def shortest_runs(chars: Sequence[int], least: int) -> Iterator[tuple[int, int]]:
    """(first, end) of the shortest run of lines from each position that has ``least``
    characters. No run holds a line with 0 characters."""
    first = total = 0
    for end, n in enumerate(chars, 1):
        if not n:
            first, total = end, 0
            continue
        total += n
        while first < end and total >= least:
            yield first, end
            total -= chars[first]
            first += 1


def common_blocks(later: Sequence[int], earlier: Sequence[int], chars: Sequence[int], least: int) -> list[tuple[int, int]]:
    """(first, last) positions in ``later`` of the blocks of at least ``least`` characters
    that ``earlier`` has too. What is left of ``later`` has no such block."""
    blocks: list[list[int]] = []
    before = (-2, -2)
    for i, j in patience(later, earlier):
        if (i, j) == (before[0] + 1, before[1] + 1):
            blocks[-1][1] = i
        else:
            blocks.append([i, i])
        before = (i, j)
    found = [(i, j) for i, j in blocks if sum(chars[i:j + 1]) >= least]

    known = set(earlier)
    left = [n if x in known else 0 for x, n in zip(later, chars, strict=True)]
    for i, j in found:
        left[i:j + 1] = [0] * (j + 1 - i)
    runs = list(shortest_runs(left, least))
    if not runs:
        return found
    length = dict(zip(later, chars, strict=True))
    places: dict[tuple[int, ...], int] = {}
    for i, end in shortest_runs([length.get(x, 0) for x in earlier], least):
        places.setdefault(tuple(earlier[i:end]), i)
    done = 0
    for i, end in runs:
        place = places.get(tuple(later[i:end])) if i >= done else None
        if place is None:
            continue
        place += end - i
        while end < len(later) and left[end] and place < len(earlier) and later[end] == earlier[place]:
            end, place = end + 1, place + 1
        found.append((i, end - 1))
        done = end
    return sorted(found)


def run_hashes(hashes: np.ndarray, chars: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shortest runs of lines with at least ``least`` characters that start or
    end at each line, and the number of the document that each lies in. The documents'
    lines follow one another; ``ends`` has the position after each document's last line."""
    n = len(hashes)
    before = np.r_[0, np.cumsum(chars, dtype=np.int64)]
    first = np.r_[np.arange(n), np.searchsorted(before, before[1:] - least, "right") - 1]
    end = np.r_[np.searchsorted(before, before[:-1] + least), np.arange(1, n + 1)]
    doc = np.searchsorted(ends, first, "right")
    whole = (first >= 0) & (end <= np.r_[ends, 0][doc])
    first, end = np.divmod(np.unique(first[whole] * (n + 1) + end[whole]), n + 1)
    # A run's hash is a polynomial in the factor, shifted to start at its first line.
    powers, back = (np.cumprod(np.r_[np.uint64(1), np.full(n, f, np.uint64)]) for f in (FACTOR, INVERSE))
    sums = np.r_[np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers[:n])]
    return ((sums[end] - sums[first]) * back[first]).view(np.int64), np.searchsorted(ends, first, "right")


def repeated_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_hash, blocks): for each document with something to delete, the
    (first, last) numbers of the lines of each block, counted from 0."""
    trimmed = F.transform(F.split("text", "\n"), lambda x: F.trim(x))
    lines = stored(docs.filter("doc_id is not null and text <> ''").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.filter(F.transform(trimmed, lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("hash"), F.length(x).alias("chars"))),
                 lambda x: x.chars > 0).alias("lines")))
    kind = lines.schema["doc"].dataType.simpleString()

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(1)
            ends = np.cumsum(of.value_lengths().to_numpy(), dtype=np.int64)
            line = of.flatten()
            key, doc = run_hashes(line.field("hash").to_numpy(), line.field("chars").to_numpy(), ends, block_chars)
            yield pa.record_batch([batch.column(0).take(pa.array(doc)), pa.array(key)], names=["doc", "key"])

    keys = lines.select("doc", "lines").mapInArrow(runs, f"doc {kind}, key bigint")
    first = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first <> last").drop("last")
    pairs = keys.join(first, "key").filter("doc <> first").select("doc", "first").distinct()
    both = (pairs.join(lines, "doc").select("first", "doc", F.col("lines").alias("later"))
            .join(lines.select(F.col("doc").alias("first"), F.col("lines.hash").alias("earlier")), "first")
            .select("doc", F.col("later.hash").alias("later"), F.col("later.chars").alias("chars"), F.col("later.at").alias("at"), "earlier"))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(batch.num_rows):
                later, chars, lines, earlier = (batch.column(c)[at].as_py() for c in range(1, 5))
                found.append([{"first": lines[i], "last": lines[j]} for i, j in common_blocks(later, earlier, chars, block_chars)])
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], names=["doc", "blocks"])

    return (both.mapInArrow(align, f"doc {kind}, blocks array<struct<first:int,last:int>>").filter(F.size("blocks") > 0)
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")).select("doc.*", "blocks"))


def remove_repeated_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with shortened texts and two last columns:
    ``n_lines`` and ``n_removed`` (lines).

    A text left without lines is empty. Null texts stay null. Rows without a
    doc_id, having no place in the order, stay as they are. Repeated rows (same
    doc_id and text) are one document and are shortened alike; of rows that share a
    doc_id but not the text, the order of the texts' hashes decides.
    """
    blocks = repeated_blocks(docs, block_chars).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "blocks": "_blocks"})
    joined = docs.join(blocks.hint("shuffle_hash"), (docs["doc_id"] == blocks["_id"]) & (F.xxhash64(docs["text"]) == blocks["_hash"]), "left")
    lines = F.split(docs["text"], "\n")
    left = F.filter(lines, lambda _, i: ~F.exists("_blocks", lambda b: i.between(b["first"], b["last"])))
    keep = [docs[c] for c in docs.columns if c not in ("n_lines", "n_removed", "text")]
    out = joined.select(*keep, F.when(F.col("_blocks").isNull(), docs["text"]).otherwise(F.array_join(left, "\n")).alias("text"),
                        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                        F.when(F.col("_blocks").isNull(), 0).otherwise(F.size(lines) - F.size(left)).alias("n_removed"))
    return out.select(*(c for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")
