import random

from dealflow.llm import line_dedup


def test_patience_aligns_around_unique_lines():
    assert line_dedup.patience([1, 2, 3, 9, 4], [7, 1, 2, 3, 4]) == [(0, 1), (1, 2), (2, 3), (4, 4)]
    assert line_dedup.patience([], [1]) == []
    a = [5, 1, 5, 2, 5, 3]
    assert line_dedup.patience(a, a) == [(i, i) for i in range(6)]
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        found = line_dedup.patience(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:], strict=False))


def test_nothing_left_is_common_to_both():
    rng = random.Random(5)
    for _ in range(3000):
        size = [rng.randint(1, 9) for _ in range(6)]
        later, earlier = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        runs = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
        blocks = line_dedup.common_blocks(later, earlier, [size[x] for x in later], 10)
        gone = [k for i, j in blocks for k in range(i, j + 1)]
        assert len(gone) == len(set(gone))
        assert all(tuple(later[i:j + 1]) in runs and sum(size[x] for x in later[i:j + 1]) >= 10 for i, j in blocks)
        for i in range(len(later)):
            for j in range(i + 1, len(later) + 1):
                if sum(size[x] for x in later[i:j]) >= 10 and tuple(later[i:j]) in runs:
                    assert not set(gone).isdisjoint(range(i, j))


def line(rng):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(10))


def test_first_document_keeps_a_passage_and_later_ones_lose_it(spark):
    rng = random.Random(2)
    passage = [line(rng) for _ in range(3)]
    own = {i: [line(rng) for _ in range(4)] for i in range(1, 200)}
    notice = "A short notice."  # in every document, never removed
    rows = [(i, "\n".join([notice, *own[i][:2], *(passage if i % 2 else []), "", *own[i][2:]])) for i in own]
    rows += [(500, "\n".join(own[4])), (501, None), (502, ""), (None, "\n".join(passage)), (1000, rows[0][1]), (1000, rows[0][1])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_removed int")
    got = {}
    for r in line_dedup.remove_repeated_blocks(docs).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert sum(map(len, got.values())) == len(rows)
    texts = dict(rows)
    for i in own:
        want = texts[i] if i == 1 or i % 2 == 0 else "\n".join([notice, *own[i][:2], "", *own[i][2:]])
        assert got[i][0].text == want
        assert got[i][0].n_removed == (3 if i % 2 and i > 1 else 0)
    assert got[500][0].text == ""
    assert got[501][0].text is None and got[502][0].text == ""
    assert got[None][0].text == "\n".join(passage)
    assert [r.text.strip() for r in got[1000]] == ["", ""]


def test_long_lines_count_however_many_documents_have_them(spark):
    rng = random.Random(3)
    passage, copy = line(rng) * 2, line(rng) * 2
    texts = {i: "\n".join([line(rng), passage, line(rng)]) for i in range(70)} | {i: copy for i in range(100, 170)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_blocks(docs).collect()}
    assert {i for i in got if passage in got[i]} == {0}
    assert {i for i in got if copy in got[i]} == {100}
    assert all(got[i].split("\n") == texts[i].split("\n")[::2] for i in range(1, 70))


def test_short_lines_lead_to_the_document_that_has_them_all(spark):
    a, b, c = "a" * 40, "b" * 40, "c" * 40
    texts = {1: [a, b, "own 1"], 2: ["own 2", b, c], 3: ["own 3", a, b, c], 4: ["own 4", a, b, c, "last"]}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_blocks(docs).collect()}
    assert got == texts | {4: ["own 4", "last"]}


def test_passages_that_stand_twice_in_one_document(spark):
    rng = random.Random(6)
    passage = [line(rng) for _ in range(3)]
    own = {i: [line(rng) for _ in range(3)] for i in range(60)}
    texts = {i: [o[0], *passage, o[1], *(passage if i in (0, 7) else []), o[2]] for i, o in own.items()}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_blocks(docs).collect()}
    assert got == own | {0: texts[0]}


def test_empty_table(spark):
    assert line_dedup.remove_repeated_blocks(spark.createDataFrame([], "doc_id long, text string")).count() == 0
