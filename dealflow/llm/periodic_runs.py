"""Finding the runs of a text that repeat the same few words over and over.

A run is a stretch of words in which every word equals the one a period before it, at
least ``TURNS`` periods long and as far as it goes in both directions.

Runs are found by block convolution. At each dyadic scale the words are cut into blocks.
A long enough run with a period of that scale contains two neighbouring blocks that
return exactly one period later. The number of squared differences between a block and
every place in the window that follows it is a convolution, so one number-theoretic
transform per block tells all places where the difference is zero. Such distances are
seeds: each is extended word by word, which also proves it.

Transforms work modulo a prime small enough for exact sums in floating-point matrix
products. Texts of a batch are transformed together, kept apart by separators.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run holds its period at least this often, and has at least so many words.
TURNS = 4
LEAST_WORDS = 6
#: 7 * 2**20 + 1, with the primitive root 3: 128 products of two residues stay below 2**53.
PRIME = 7340033
ROOT = 3
RADIX = 128
#: Longer blocks are not transformed; longer periods take more windows instead.
LONGEST_BLOCK = 1 << 18
#: Words that are searched together.
TOGETHER = 1 << 17


def _mod(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53 modulo the prime, as residues around zero."""
    turns = x * (1.0 / PRIME)
    np.rint(turns, out=turns)
    turns *= PRIME
    return np.subtract(x, turns, out=turns)


@functools.cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    out = np.ones(1)
    while len(out) < size:
        out = np.r_[out, _mod(out * pow(root, len(out), PRIME))]
    return out


@functools.cache
def _matrix(size: int, inverse: bool) -> np.ndarray:
    at = np.arange(size)
    return _powers(size, inverse)[np.outer(at, at) % size]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; an inverse one is not divided by the size."""
    rows, size = x.shape
    if size <= RADIX:
        return _mod(x @ _matrix(size, inverse))
    rest = size // RADIX
    x = _mod(_matrix(RADIX, inverse) @ x.reshape(rows, RADIX, rest))
    x = _mod(x * _powers(size, inverse)[np.outer(np.arange(RADIX), np.arange(rest))])
    x = transform(x.reshape(rows * RADIX, rest), inverse)
    return x.reshape(rows, RADIX, rest).transpose(0, 2, 1).reshape(rows, size)


def seeds(values: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance) where a block and the next one both return at a distance from
    ``scale`` to twice that; of neighbouring places with one distance only the first."""
    size = min(scale, LONGEST_BLOCK)
    count = -(-len(values) // size)
    # Zeros at the end: blocks that reach into them are matched like others, and not confirmed.
    blocks = np.zeros((count + 2 * scale // size + 1, 2 * size))
    blocks[:count, :size].flat[:len(values)] = values
    spectra = transform(blocks)
    mirrored = np.hstack([spectra[:count, :1], spectra[:count, :0:-1]])
    sign = np.where(np.arange(2 * size) % 2, -1.0, 1.0)
    # An inverse transform is 2 * size times too large, so the squares are taken size times.
    squares = np.r_[0, np.cumsum(_mod(_mod(blocks[:, :size].ravel() ** 2) * size))]
    ends = np.arange(count)[:, None] * size
    own = squares[ends + size] - squares[ends]
    for ahead in range(scale // size, 2 * scale // size):
        window = spectra[ahead + 1:ahead + 1 + count] * sign
        window += spectra[ahead:ahead + count]
        window *= mirrored
        differences = -transform(_mod(window), inverse=True)[:, :size]
        start = ahead * size
        differences += (squares[start + size:start + size + count * size] - squares[start:start + count * size]).reshape(count, size)
        differences += own
        equal = np.abs(_mod(differences)) < 0.5
        both = equal[:-1] & equal[1:]
        both[1:] &= ~both[:-1].copy()
        block, shift = np.nonzero(both)
        yield block * size, start + shift


def extended(codes: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """How far the stretch around ``place`` keeps ``period``: its start and end."""
    ahead, step = place, 64
    while True:
        right = codes[ahead + period:ahead + period + step]
        differ = codes[ahead:ahead + len(right)] != right
        if differ.any() or not len(right):
            end = ahead + period + (int(differ.argmax()) if len(right) else 0)
            break
        ahead, step = ahead + len(right), step * 2
    back, step = place, 64
    while back:
        low = max(0, back - step)
        differ = codes[low:back] != codes[low + period:back + period]
        if differ.any():
            back -= int(differ[::-1].argmax())
            break
        back, step = low, step * 2
    return back, end


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Each text's runs (start, length, smallest period) by start, then period.
    A text is given as one whole number, 0 or more, for each word."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    most = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    # After each text stands a number that stands nowhere else.
    codes = np.concatenate([x for i, t in enumerate(texts) for x in (t, [most + i])]).astype(np.int64) if texts else np.zeros(0, np.int64)
    values = np.random.default_rng(7).integers(1, PRIME, most + len(texts))[codes].astype(np.float64)
    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(len(codes), np.int64)  # where the known runs over a place end
    scale = 1
    while len(texts) and scale * TURNS <= sizes.max():
        at = np.flatnonzero(np.repeat(sizes >= max(scale * TURNS, LEAST_WORDS), sizes + 1))
        if len(at):
            new = []
            for block, period in seeds(values[at], scale):
                place = at[block]
                # Inside a run of a smaller period only its multiples return.
                fresh = place + min(scale, LONGEST_BLOCK) + period > covered[place]
                for p, q in zip(place[fresh].tolist(), period[fresh].tolist(), strict=True):
                    run = extended(codes, p, q)
                    if run[1] - run[0] >= max(LEAST_WORDS, TURNS * q) and found.setdefault(run, q) == q:
                        new.append(run)
            for start, end in new:
                np.maximum(covered[start:end], end, out=covered[start:end])
        scale *= 2
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in found.items():
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[text].append((start - int(starts[text]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _together(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """The texts in groups of a bounded number of words (a longer text is one of its own)."""
    group: list[list[bytes]] = []
    words = 0
    for text in texts:
        if group and words + len(text) > TOGETHER:
            yield group
            group, words = [], 0
        group.append(text)
        words += len(text)
    if group:
        yield group


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, with one space between them."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, text, ...): doc_id, ``runs`` (start, length, period,
    by start, then period; starts count words from 0) and ``collapsed``, the text's words
    without the repetitions of its runs.

    A null text, like one without words, has no runs and an empty collapsed text. Rows
    that repeat a document are treated alike; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            texts = ((t or b"").split() for t in batch.column(1).to_pylist())
            for group in _together(texts):
                sizes = [len(t) for t in group]
                codes = pd.factorize(np.array([w for t in group for w in t], object))[0] if sum(sizes) else np.zeros(0, np.int64)
                runs = runs_of(np.split(codes, np.cumsum(sizes)[:-1]))
                rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of] for of in runs]
                yield pa.record_batch([
                    batch.column(0).slice(done, len(group)), pa.array(rows, run_type),
                    pa.array([collapse(t, r) for t, r in zip(group, runs, strict=True)], pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])
                done += len(group)

    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
