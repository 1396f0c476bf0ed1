import os
import random
import struct
import zlib
from collections import Counter, defaultdict, deque

from tokenizers import Tokenizer

from dealflow.llm import packing


def test_ids_are_the_tokenizer_s():
    path = packing.tokenizer_file(None)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True  # a special token's name in a text is ordinary text
    texts = ["", " ", "a", " a  b ", "one two\n three\n\n  four ", "\tx  y", "don't  stop\r\n", "é ü 日本 123 45", "end ", "a \n", None,
             "<|endoftext|> x", " " * 300_000 + "a", "\n \t" * 100_000, "ab#" * 50_000, "".join(map(chr, range(0x3000)))]
    coded = packing.encode(texts, path)
    for text, ids in zip(texts, coded, strict=True):
        assert list(struct.unpack(f"<{len(ids) // 2}H", ids)) == plain.encode(text or "", add_special_tokens=False).ids


def test_round_robin_keeps_shares_and_carries_credit():
    rng = random.Random(2)
    queues = {s: deque() for s in "abc"}
    sizes, source = [], []
    for s, docs in (("a", 600), ("b", 300), ("c", 100)):
        for _ in range(docs):
            queues[s].append((len(sizes), n := rng.randint(50, 150)))
            sizes.append(n)
            source.append(s)
    total = sum(sizes)
    shares = {s: sum(n for n, x in zip(sizes, source, strict=True) if x == s) / total for s in queues}
    order = list(packing.round_robin(queues, shares, dict.fromkeys(queues, 0.0), 2000))
    assert sorted(order) == list(range(len(sizes)))
    sent, seen = 0, Counter()
    for i in order:
        sent += sizes[i]
        seen[source[i]] += sizes[i]
        assert all(abs(seen[s] - shares[s] * sent) < 2000 + 150 for s in shares)


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "x1,", "\nline"]) for _ in range(rng.choice([0, 3, 200, 3000]))), rng.choice(["s", "t", None]), 1)
            for i in range(120)] + [(500, None, "s", 1), (501, "same", "s", 1), (501, "same", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length long")
    old = packing.GROUP_TOKENS
    packing.GROUP_TOKENS = 20_000
    try:
        pieces = packing.pack(docs, with_ids=True).collect()
    finally:
        packing.GROUP_TOKENS = old
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in rows:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        got = sorted(by_doc[doc_id], key=lambda p: p.start)
        if doc_id != 501:
            assert b"".join(p.ids for p in got) == struct.pack(f"<{len(want)}I", *want)
        assert all(p.doc_tokens == len(want) for p in got)
    assert sum(p.length for p in by_doc[501]) == 2 * by_doc[501][0].doc_tokens
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 1024 or at.bit_count() == 1


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
