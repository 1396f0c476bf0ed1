"""Finding license texts in documents.

Two things count as a license: one of a few fixed phrases, wherever its words stand one
after the other, and a block of text that holds nearly all words of a known notice.

The second is an exact set-similarity join between text blocks (lines and paragraphs) and
the notices. The words of the notices are ordered by how many documents hold them, the
rarest first. A block with enough words of a notice must share one of the notice's first
words with it (prefix filter), must hold enough known words at all (length filter), and
what is left of both after the first shared word must still suffice (positional filter).
Only pairs that pass are compared as whole sets. The word counts cover every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license by themselves, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: The notices that licenses ask to be kept or shown, with their labels.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies.",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
              "You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
            "as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
           "this file, You can obtain one at",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                 "sell, or distribute this software",
    "proprietary": "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
                   "without the prior written permission of the publisher",
}
#: Share of a notice's different words that a block must hold.
CONTAINMENT = 0.9

#: Bytes that separate words become spaces, capital letters small ones; line feeds stay.
_plain = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32 for b in range(256))


def blocks_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of each line, and of each paragraph of several lines."""
    paragraph: list[bytes] = []
    lines = 0
    for line in [*text.translate(_plain).split(b"\n"), b""]:
        words = line.split()
        if words:
            yield words
            paragraph += words
            lines += 1
        else:
            if lines > 1:
                yield paragraph
            paragraph, lines = [], 0


class Notices:
    """The notices as sets of words in a global order, indexed by their first words."""

    def __init__(self, notices: Mapping[str, str], counts: Mapping[bytes, int], containment: float = CONTAINMENT):
        words = {label: set(text.encode().translate(_plain).split()) for label, text in notices.items()}
        order = sorted(set().union(*words.values()), key=lambda w: (counts.get(w, 0), w))
        self.words = frozenset(order)
        self.rank = {w: i for i, w in enumerate(order)}
        self.sets = {label: sorted(self.rank[w] for w in of) for label, of in words.items()}
        self.least = {label: math.ceil(containment * len(of) - 1e-9) for label, of in words.items()}
        self.by_first: dict[int, list[tuple[str, int]]] = {}
        for label, of in self.sets.items():
            for place, rank in enumerate(of[:len(of) - self.least[label] + 1]):
                self.by_first.setdefault(rank, []).append((label, place))

    def found_in(self, block: Iterable[bytes]) -> dict[str, float]:
        """Label and containment of every notice that the block holds nearly whole."""
        known = sorted(self.rank[w] for w in self.words.intersection(block))
        seen: set[str] = set()
        out = {}
        for at, rank in enumerate(known):
            for label, place in self.by_first.get(rank, ()):
                if label in seen:
                    continue
                # No rarer word is shared, so the rest of both must suffice.
                seen.add(label)
                of, least = self.sets[label], self.least[label]
                if len(known) >= least and min(len(known) - at, len(of) - place) >= least:
                    shared = len(set(of).intersection(known))
                    if shared >= least:
                        out[label] = shared / len(of)
        return out


def word_counts(docs: DataFrame, words: Iterable[bytes]) -> dict[bytes, int]:
    """How many of ``docs`` (text, ...) hold each of the given words; the result is no
    larger than the given words."""
    wanted = set(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(wanted, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for w in wanted.intersection((text or b"").translate(_plain).split()):
                    total[w] += 1
        yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    counted = docs.selectExpr("cast(text as binary) as text").mapInArrow(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def phrase_places(words: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    """(word number, label) of every place where a phrase's words stand together."""
    text = b" " + b" ".join(words) + b" "
    out = []
    for phrase, label in phrases.items():
        at, before, word = text.find(phrase), 0, 0
        while at >= 0:
            word += text.count(b" ", before, at)
            out.append((word, label))
            at, before = text.find(phrase, at + 1), at
    return out


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """For each of ``docs`` (doc_id, text, ...): doc_id, n_words, ``phrases`` (word number
    from 0 and label of each fixed phrase, in order) and ``notices`` (label and containment
    of each notice that a line or paragraph holds, by label).

    A null text is an empty one: no words, no licenses. Rows that repeat a document are
    treated alike; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    phrases = {b" " + p.encode() + b" ": label for p, label in PHRASES.items()}
    vocabulary = set().union(*(n.encode().translate(_plain).split() for n in notices.values())) if notices else set()
    index = Notices(notices, word_counts(docs, vocabulary), containment)
    fewest = min(index.least.values(), default=0)
    phrase_type = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    notice_type = pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, held = np.zeros(batch.num_rows, np.int64), [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                text = text or b""
                words = text.translate(_plain).split()
                sizes[i] = len(words)
                places.append([{"word": w, "label": label} for w, label in sorted(phrase_places(words, phrases))])
                best: dict[str, float] = {}
                # A text without enough known words has no block with enough of them.
                if len(index.words.intersection(words)) >= fewest:
                    for block in blocks_of(text):
                        for label, share in index.found_in(block).items():
                            best[label] = max(share, best.get(label, 0.0))
                held.append([{"label": label, "containment": best[label]} for label in sorted(best)])
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(places, phrase_type), pa.array(held, notice_type)],
                                  names=["doc_id", "n_words", "phrases", "notices"])

    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        find, f"doc_id {kind}, n_words bigint, phrases array<struct<word: bigint, label: string>>, "
              "notices array<struct<label: string, containment: double>>")
