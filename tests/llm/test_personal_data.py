import random
import re

from dealflow.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), order, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(out)]


def test_strict_spans_equal_the_plain_patterns(spark):
    rng = random.Random(9)
    # Made-up personal data.
    known = ["a.b@mail.example.com", "x@y.z_q@r.s", "1.2.3.4.5", "300.1.1.1", "+1 (555) 010-0199", "4111 1111 1111 1111", "4111-1111-1111-1112", "\x01", "\x02é", "@", "+", "é", "\n", "😀"]
    texts = [None, "", "1" * 50_000, "a" * 100_000, "+1" + "(" * 20_000]
    texts += ["".join(rng.choice([*known, " ", " ", "".join(rng.choice("0123456789.-@+ a") for _ in range(8))]) for _ in range(rng.randint(1, 12))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in personal_data.find(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.strict] == plain(texts[r.doc_id]), texts[r.doc_id][:200]


def test_looser_spans_are_added(spark):
    texts = ["call me: (555) 010-0199 now", "jo [at] example [dot] com", "password=0a1b2c3d4e5f is it", "no data 12 here", "12 2024"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 30)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_data.find(docs).collect() if r.doc_id < 5}
    assert got == {0: [("phone", 9)], 1: [("email", 0)], 2: [("secret", 0)], 3: [], 4: []}


def test_a_long_secret_is_one_span(spark):
    secret = "0aB-/+_9" * 70  # made up
    texts = [f"token: {secret} and more", f"password={secret * 20}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 20)], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "secret"] for r in personal_data.find(docs).collect()}
    assert got == {i: [(0, 7 + len(secret)) if i % 2 == 0 else (0, 9 + 20 * len(secret))] for i in range(40)}


def test_empty_table(spark):
    assert personal_data.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
