"""Packing documents into training sequences with a steady mix of sources.

Every document becomes its token ids plus one closing id 0. Documents are dealt
over packing groups of a bounded number of tokens. In each group every source has
a queue, and deficit round-robin serves them: in each window a source's credit
grows by its target share of the window's tokens, and it sends whole documents
while its credit lasts. What it could not send is carried to the next window, and
from group to group, so the mix holds all along the result. The stream is then cut
into sequences; the last tokens of a group go into sequences whose lengths are
powers of two, so that nothing is padded.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from tokenizers import Tokenizer

from dealflow.llm.common import stored, tokenizer_file
from dealflow.session import materialize

SEQUENCE_TOKENS = 1024
#: Tokens of a window in which the sources keep their shares.
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
#: Tokens that one task packs at a time.
GROUP_TOKENS = 4_000_000
END_ID = 0

#: How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that the fast encoder's pattern cannot match within its stack.
LONG_SPACE = re.compile(r"\s{1000}")


@cache
def _encoders(path: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    """The tokenizer of a file and, for a plain byte-level vocabulary whose ids are in
    the order of its merges, an encoder that gives the same ids in half the time."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spec = json.loads(tokenizer.to_str())
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split.get("use_regex", True)):
        return tokenizer, None
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
        return tokenizer, None
    # Visible Latin-1 characters stand for their own bytes, those from U+0100 on for the other bytes in turn.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    ranks = {bytes(map(byte.__getitem__, token)): model["vocab"][token] for token in [*byte, *merged]}
    return tokenizer, tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(texts: list[str | None], path: str) -> list[bytes]:
    """Each text's ids as little-endian 16-bit numbers (32-bit if the vocabulary is larger)."""
    tokenizer, fast = _encoders(path)
    kind = id_type(path)
    return [np.array(tokenizer.encode(text, add_special_tokens=False).ids if fast is None or LONG_SPACE.search(text)
                     else fast.encode_ordinary(text), kind).tobytes()
            for text in (text or "" for text in texts)]


def id_type(path: str) -> str:
    return "<u2" if _encoders(path)[0].get_vocab_size() <= 1 << 16 else "<u4"


def _tokens(docs: DataFrame, path: str) -> DataFrame:
    """(row, doc_id, source, n, ids, width) of every document, the closing id included."""
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = encode(part.column(3).to_pylist(), path)
                width = np.dtype(id_type(path)).itemsize
                ids = [x + bytes(width) for x in ids]
                yield pa.record_batch(
                    [part.column(0), part.column(1), part.column(2), pa.array([len(x) // width for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([width] * len(ids), pa.int32())],
                    names=["row", "doc_id", "source", "n", "ids", "width"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return rows.mapInArrow(run, f"row bigint, doc_id {id_kind}, source string, n bigint, ids binary, width int")


def round_robin(queues: dict[str, deque], shares: dict[str, float], credit: dict[str, float], window: int) -> Iterator[int]:
    """The order in which documents leave the queues of (document, tokens)."""
    while any(queues.values()):
        open_queues = {s: q for s, q in queues.items() if q}
        # Windows in which no source can send anything yet are passed in one step.
        wait = min(max(0.0, q[0][1] - credit[s]) / (shares[s] * window) for s, q in open_queues.items())
        passed = max(1, int(np.ceil(wait)))
        for source, queue in open_queues.items():
            credit[source] += passed * shares[source] * window
            while queue and queue[0][1] <= credit[source]:
                doc, n = queue.popleft()
                credit[source] -= n
                yield doc


def sequence_lengths(tokens: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then powers of two that sum up to what is left."""
    left = tokens % most
    return [most] * (tokens // most) + [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, shares: dict[str, float] | None = None,
         with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text, ...) into sequences of at most 1024 tokens.

    Returns one row per piece: doc_id, source, start (the document's ids before the
    piece), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset, and with ``with_ids`` the ids themselves.
    ``shares`` are the sources' target shares; by default their shares of all tokens.
    A null or empty text is one closing id. Null sources are a source of their own.
    Repeated rows are packed each time.
    """
    path = tokenizer_file(tokenizer)
    rows = stored(_tokens(docs, path))
    total = rows.agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-total // GROUP_TOKENS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))

    counts = rows.groupBy("part", "source").agg(F.sum("n").alias("n"))
    by_source = counts.groupBy("source").agg((F.sum("n") / F.lit(float(total or 1))).alias("share"))
    if shares is not None:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        by_source = by_source.withColumn("share", F.coalesce(given[F.col("source")], F.lit(1e-6)))
    parts = counts.groupBy("part").agg(F.sum("n").alias("part_tokens"))
    sequences = F.floor(F.col("part_tokens") / SEQUENCE_TOKENS) + F.bit_count(F.col("part_tokens") % SEQUENCE_TOKENS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum(sequences).over(before), F.lit(0)).alias("first_sequence"),
                         F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("tokens_before"))
    sent_before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    state = materialize(
        counts.withColumn("sent", sent_before).join(by_source, "source").join(parts, "part")
        .select("part", "source", "share", (F.col("share") * F.col("tokens_before") - F.col("sent")).alias("credit"), "first_sequence"))

    out = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("source", pa.string()), *((c, pa.int64()) for c in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))] + [("ids", pa.binary())] * with_ids)

    def run(docs: pa.Table, state: pa.Table) -> pa.Table:
        docs = docs.sort_by("row")
        n = docs.column("n").to_numpy()
        sources = docs.column("source").to_pylist()
        queues: dict[str, deque] = {}
        for i, source in enumerate(sources):
            queues.setdefault(source, deque()).append((i, int(n[i])))
        info = {r["source"]: r for r in state.to_pylist()}
        credit = {s: info[s]["credit"] for s in queues}
        order = np.fromiter(round_robin(queues, {s: info[s]["share"] for s in queues}, credit, WINDOW_TOKENS), np.int64, len(n))
        width = docs.column("width")[0].as_py()
        ids = docs.column("ids").to_pylist()
        stream = memoryview(np.frombuffer(b"".join(ids[i] for i in order), f"<u{width}").astype("<u4").tobytes())
        doc_end = np.cumsum(n[order])
        seq_end = np.cumsum(sequence_lengths(int(doc_end[-1])))
        end = np.union1d(doc_end, seq_end)
        begin = np.r_[0, end[:-1]]
        doc, seq = np.searchsorted(doc_end, begin, "right"), np.searchsorted(seq_end, begin, "right")
        pieces = [stream[4 * a:4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        row = order[doc]
        columns = [docs.column("doc_id").take(pa.array(row)).combine_chunks(), docs.column("source").take(pa.array(row)).combine_chunks(),
                   begin - np.r_[0, doc_end][doc], end - begin, np.array([zlib.crc32(p) for p in pieces], np.int64), n[row],
                   next(iter(info.values()))["first_sequence"] + seq, begin - np.r_[0, seq_end][seq]]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns]
                        + [pa.array([p.tobytes() for p in pieces], pa.binary())] * with_ids, schema=out)

    return rows.groupBy("part").cogroup(state.groupBy("part")).applyInArrow(run, from_arrow_schema(out))
