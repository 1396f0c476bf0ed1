import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from dealflow.llm.common import read_table, stored, tokenizer_file


def made_up_documents(rng):
    """(doc_id, text, source, toxic): invented words; toxic texts hold made-up insults."""
    def sentence():
        return " ".join("".join(rng.choice(["ba", "ko", "mi", "ter", "son", "ul", "re", "dan"]) for _ in range(3)) for _ in range(12))

    passage = [sentence() for _ in range(3)]
    rows = []
    for i in range(900):
        lines = [sentence() for _ in range(4)]
        if i % 5 == 0:
            lines[1] += " zzgrimba vokkter quaxxmi vokkba"
        elif i % 50 in (1, 2):
            lines += passage
        rows.append((i, "\n".join(lines), "small" if i % 10 == 3 else "large", int(i % 5 == 0)))
    clean = [r for r in rows if not r[3] and r[0] % 50 not in (1, 2)]
    rows += [(1000 + i, r[1].replace("\n", " ") if i % 2 else r[1], r[2], 0) for i, r in enumerate(clean[:40])]
    return rows, passage


def test_every_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    rows, passage = made_up_documents(random.Random(6))
    spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int").drop("toxic").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 600], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, str(tmp_path), "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        kept[name] = docs
        assert name == "packing" or docs.columns == columns

    toxic = {r[0] for r in rows if r[3]}
    after = {r.doc_id for r in kept["toxicity"].select("doc_id").collect()}
    assert len(after & toxic) < 0.05 * len(toxic) and len(after - toxic) > 0.97 * (len(rows) - len(toxic))
    holders = [r.doc_id for r in kept["line dedup"].collect() if passage[1] in r.text]
    assert holders == [min(i for i in after if i % 50 in (1, 2) and i < 1000)]
    single = {r.doc_id: r.text for r in kept["near copies"].collect()}
    # Copies go, line by line or as near copies; of those without a line left one stays.
    assert not [i for i in single if i >= 1000 and single[i].strip()] and set(single) >= {i for i in after if i < 1000}
    mixed = kept["source mixing"].collect()
    uses = Counter(r.doc_id for r in mixed)
    assert set(uses) == set(single) and max(uses.values()) == 2
    assert {r.source for r in mixed if uses[r.doc_id] == 2} == {"small"}

    # Packing: all ids of all uses, in sequences without gaps.
    encode = Tokenizer.from_file(tokenizer_file(None)).encode
    pieces = kept["packing"].collect()
    ids: dict[int, Counter] = {}
    for p in pieces:
        for at in range(p.length):
            ids.setdefault(p.doc_id, Counter())[p.start + at, int.from_bytes(p.ids[4 * at:4 * at + 4], "little")] += 1
    for i, n in uses.items():
        expected = [*encode(single[i], add_special_tokens=False).ids, 0]
        assert ids[i] == Counter({(at, x): n for at, x in enumerate(expected)})
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n == 1024 or n & (n - 1) == 0 for n in ends.values())


def test_pipeline_over_odd_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert packed.count() > 0
