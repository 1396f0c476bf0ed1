"""Personal data in texts: strict formats, and looser ones judged by weak supervision.

Strict patterns (e-mail and IP addresses, card and phone numbers) always count. Looser
candidates (phone numbers without a country code, disguised e-mail addresses, bank
accounts, credentials) are voted on by three labelers: the format, a gazetteer of known
endings and prefixes, and the words before the span. No label is needed:
expectation-maximisation over the counts of vote patterns estimates how far each
labeler can be trusted, per kind. With its posteriors as soft labels a naive Bayes
classifier learns what the spans of a kind look like, and decides. Texts are only
touched by built-in functions; what the driver sees is the table of patterns, whose
number of rows is bounded by the votes and features there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "secret")

#: Strict formats. Possessive repeats and the look-behind keep long runs of one kind of
#: character linear; neither changes what matches.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{1,63} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,4}",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "secret": r"(?i:(?<![a-z])(?:password|passwd|token|secret|api_?key) ?[=:] ?\"?[0-9a-z_/+-]{8,}+)|(?<![0-9A-Za-z])[A-Z]{4}[0-9A-Z]{16}(?![0-9A-Za-z])",
}
#: What a text must hold to be searched for a kind at all.
NEEDED = {"email": r"@|[\[(]at[\])]", "ip": r"\.[0-9]", "card": r"[0-9]", "phone": r"[0-9]", "account": r"[A-Z]{2}[0-9]{2}", "secret": r"[=:]|[A-Z0-9]{20}"}
#: Gazetteer: what known instances of a kind end or begin with.
KNOWN = {
    "email": r"(?i)[. ](?:com|org|net|edu|gov|info|io|de|fr|es|nl|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9])",
    "card": r"^[3-6]",
    "phone": r"^[+(]?(?:1|3[0-9]|4[0-9]|0[1-9]|[2-9][0-9]{2})",
    "account": r"^(?:AT|BE|CH|DE|ES|FI|FR|GB|IE|IT|LU|NL|PL|PT|SE)",
    "secret": r"^(?:AKIA|ASIA)|(?i)^(?:password|token|secret|api)",
}
#: Words that announce a kind.
CUES = {
    "email": "mail|contact|write|schreib|correo", "ip": "ip|host|server|address", "card": "card|visa|master|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|handy|llam|appel", "account": "iban|account|konto|compte|cuenta", "secret": "key|login|user|auth|secret|pass",
}
CONTEXT_CHARS = 24
ROUNDS = 50


def _plain(text: Column) -> Column:
    """The text with the two characters that mark matches replaced, one for one."""
    return F.translate(F.coalesce(text, F.lit("")), "\x01\x02", "\x03\x03")


def pieces(text: Column, pattern: str, needed: str) -> Column:
    """The text cut before each of the pattern's leftmost matches that do not overlap,
    with a mark after each match; null if the text lacks what a match needs."""
    return F.when(text.rlike(needed), F.split(F.regexp_replace(text, pattern, "\x01$0\x02"), "\x01"))


def matches(cut: Column) -> Column:
    """Array of (start, end, match, before) from ``pieces``, in code points, with the
    characters before each match."""
    kind = "array<struct<start:int,end:int,match:string,before:string>>"

    def step(done: Column, piece: Column) -> Column:
        match = F.substring_index(piece, "\x02", 1)
        found = F.struct(done["at"].alias("start"), (done["at"] + F.length(match)).alias("end"), match.alias("match"), done["before"].alias("before"))
        return F.struct((done["at"] + F.length(piece) - 1).alias("at"), F.right(piece, F.lit(CONTEXT_CHARS)).alias("before"),
                        F.concat(done["found"], F.array(found)).alias("found"))

    first = F.struct(F.length(cut[0]).alias("at"), F.right(cut[0], F.lit(CONTEXT_CHARS)).alias("before"), F.array().cast(kind).alias("found"))
    return F.when(F.size(cut) > 1, F.aggregate(F.slice(cut, F.lit(2), F.size(cut)), first, step, lambda done: done["found"])).otherwise(F.array().cast(kind))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    "card": lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: VALID[kind](s["match"]))


def _voted(kind: str, strict: bool, spans: Column) -> Column:
    """The spans with their kind, votes and features."""
    def one(s: Column) -> Column:
        match = s["match"]
        good = F.lit(True) if strict or kind == "email" else match.rlike("[0-9]") & ~match.rlike(r"(.)\1{5}")
        return F.struct(
            s["start"], F.lit(KINDS.index(kind)).alias("order"), s["end"], F.lit(kind).alias("kind"), F.lit(strict).alias("strict"),
            F.concat_ws("|", F.lit(kind), good.cast("int"), match.rlike(KNOWN[kind]).cast("int"), F.lower(s["before"]).rlike(CUES[kind]).cast("int"),
                        F.least(F.length(_digits(match)), F.lit(20)), F.when(match.rlike("[ ().-]"), "parted").otherwise("whole")).alias("pattern"))
    return F.transform(spans, one)


def reliable_patterns(counts: dict[str, int], strict: dict[str, int]) -> list[str]:
    """The patterns (kind|votes|features) that the trained classifier takes for personal data.

    ``counts`` has how often each pattern occurs, ``strict`` how often as a strict format,
    which counts as certain.
    """
    taken = []
    by_kind: dict[str, list[tuple[str, tuple[int, ...], tuple[str, ...], int, int]]] = defaultdict(list)
    for pattern, n in counts.items():
        kind, *votes, digits, shape = pattern.split("|")
        by_kind[kind].append((pattern, tuple(map(int, votes)), (digits, shape), n, strict.get(pattern, 0)))
    for rows in by_kind.values():
        labelers = range(len(rows[0][1]))
        share, right = 0.5, {(k, y): 0.8 if y else 0.3 for k in labelers for y in (0, 1)}  # chance of a yes vote
        for _ in range(ROUNDS):
            belief = []
            for _, votes, _, n, sure in rows:
                odds = share / (1 - share) * math.prod((right[k, 1] if v else 1 - right[k, 1]) / (right[k, 0] if v else 1 - right[k, 0]) for k, v in enumerate(votes))
                belief.append((sure + (n - sure) * odds / (1 + odds)) / n)
            total = sum(n for *_, n, _ in rows)
            private = sum(n * b for (*_, n, _), b in zip(rows, belief, strict=True))
            share = (private + 1) / (total + 2)
            for k in labelers:
                yes = sum(n * b for (_, votes, _, n, _), b in zip(rows, belief, strict=True) if votes[k])
                no = sum(n * (1 - b) for (_, votes, _, n, _), b in zip(rows, belief, strict=True) if votes[k])
                right[k, 1], right[k, 0] = (yes + 4) / (private + 5), (no + 1.5) / (total - private + 5)
        # Naive Bayes on the votes' posterior and the spans' features.
        seen: dict[tuple[int, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
        for (_, _, features, n, _), b in zip(rows, belief, strict=True):
            for f in enumerate(features):
                seen[f][0] += n * b
                seen[f][1] += n * (1 - b)
        for (pattern, _, features, _, _), b in zip(rows, belief, strict=True):
            score = math.log((b + 1e-6) / (1 - b + 1e-6)) + sum(
                math.log(seen[f][0] / (private + 2)) - math.log(seen[f][1] / (total - private + 2)) for f in enumerate(features))
            if score >= 0:
                taken.append(pattern)
    return sorted(taken)


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, spans array<(start, order, end, kind, strict, pattern)>) of each of
    ``docs`` (doc_id, text, ...), sorted by start, then kind.

    Positions are code points, the end exclusive. A null text is an empty one; repeated
    rows give repeated rows. Looser spans that overlap a strict one are left out.
    """
    text = F.col("text")
    rows = docs.select("doc_id", _plain(text).alias("text"))
    # Cutting is a step of its own, so that each pattern runs once over a text.
    rows = rows.select("doc_id", *(pieces(text, p, NEEDED[k]).alias(f"strict_{k}") for k, p in STRICT.items()),
                       *(pieces(text, p, NEEDED[k]).alias(f"loose_{k}") for k, p in LOOSE.items()))
    rows = rows.select("doc_id", *(matches(F.col(c)).alias(c) for c in rows.columns[1:]))
    strict = [_voted(k, True, _valid(k, F.col(f"strict_{k}"))) for k in STRICT]
    loose = [_voted(k, False, F.col(f"loose_{k}")) for k in LOOSE]
    found = stored(rows.select("doc_id", F.concat(*strict).alias("strict"), F.concat(*loose).alias("loose")))
    found = found.withColumn("loose", F.filter("loose", lambda s: ~F.exists("strict", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))))
    patterns = (found.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.pattern")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("s.strict").alias("sure")).collect())
    taken = reliable_patterns({r.pattern: r.n for r in patterns}, {r.pattern: r.sure for r in patterns})
    kept = F.filter("loose", lambda s: s["pattern"].isin(taken)) if taken else F.slice("loose", 1, 0)
    return found.select("doc_id", F.array_sort(F.concat("strict", kept)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
