"""The main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides blocks by where
they stand (menus, footers, forms, adverts and comments are out), by their share of
linked characters, their length and their density of stop words. Short blocks and
those with few stop words stay undecided; in the second pass they take the label of
the nearest decided blocks around them in the same part of the page. On pages in a
language whose stop words are not listed, length and links decide alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from he in is it of on or that the this to was were which with you
das dem den der des die ein eine einer für im in ist mit nicht sich sie und von war zu
au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con de del el en es la las lo los no para por que se su un una y
""".split())
#: Elements whose text is never shown as text.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "title")
#: Elements that hold no article text.
OUTSIDE = frozenset(("nav", "footer", "aside", "form", "menu", "button", "dialog"))
#: Words in a class, id or role that mark such elements.
OUTSIDE_NAMES = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu
modal nav navbar navigation newsletter notice popup promo related reply replies share sidebar social sponsor sponsored subscribe
""".split())
#: Words beside them that say that the element has such a part, or has none, not that it is one.
BESIDE = frozenset("has have having hide hides is no non not off show shows with without".split())
#: Elements that do not end a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup
time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

LONG_WORDS = 25
SHORT_WORDS = 10
STOP_DENSITY = 0.12
LINK_DENSITY = 0.5
UNKNOWN_WORD_CHARS = 6

_hidden = re.compile(rf"<!--.*?(?:-->|$)|<({'|'.join(HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|$)", re.I | re.S)
_tag = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""")
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    part: int
    in_article: bool


def _is_outside(tag: str, attributes: str) -> bool:
    if tag in OUTSIDE:
        return True
    names = (re.split(r"[^a-z]+", name) for m in _names.findall(attributes or "") for name in m.strip("\"'").lower().split())
    return any(not OUTSIDE_NAMES.isdisjoint(name) and BESIDE.isdisjoint(name) for name in names)


def blocks_of(html: str) -> list[Block]:
    """The page's blocks with text, in page order."""
    html = _hidden.sub(" ", html)
    out: list[Block] = []
    pieces: list[str] = []
    linked = links = articles = part = depth = 0
    outside = ""  # the element that is left out, and how many of its kind are open
    at = 0

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, linked, bool(outside), part, articles > 0))
        pieces.clear()
        linked = 0

    for m in _tag.finditer(html):
        text = unescape(html[at:m.start()])
        at = m.end()
        pieces.append(text)
        linked += len(text) * bool(links)
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            if not outside and not closing and tag not in VOID and tag != "a" and _is_outside(tag, m[3]):
                end()
                outside, depth = tag, 1
                continue
        else:
            end()
            links = 0
            if outside == "p" and tag != "p":  # a paragraph ends where the next block begins
                outside = ""
        if outside:
            if tag == outside:
                depth += -1 if closing else 1
                if depth <= 0 or tag == "p":
                    end()
                    outside = ""
            if outside or closing:
                continue
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
            part += 1
        elif not closing and tag not in VOID and tag not in INLINE and tag not in ("html", "head", "body") and (
                _is_outside(tag, m[3]) or tag == "header" and not articles):
            outside, depth = tag, 1
    pieces.append(unescape(html[at:]))
    end()
    return out


def is_dense(words: list[str]) -> bool:
    return sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words)


def knows_language(blocks: list[Block]) -> bool:
    """Whether the page's text outside its menus has enough of the listed stop words."""
    words = [w for b in blocks if not b.outside and b.linked <= LINK_DENSITY * len(b.text) for w in b.text.lower().split()]
    return sum(w in STOP_WORDS for w in words) >= STOP_DENSITY / 2 * len(words)


def first_label(block: Block, known: bool = True) -> bool | None:
    """True for main text, False for the rest, None if it can't be told from the block.
    In a language that is not ``known``, words are counted by their usual length, so
    that scripts without spaces have some too."""
    if block.outside or block.linked > LINK_DENSITY * len(block.text):
        return False
    words = block.text.lower().split()
    count = len(words) if known else max(len(words), len(block.text) // UNKNOWN_WORD_CHARS)
    if count >= (SHORT_WORDS if block.in_article else LONG_WORDS) and (not known or is_dense(words)):
        return True
    return None


def main_text(html: str | None) -> str:
    """The main text, one line per block; empty if there is none."""
    blocks = blocks_of(html or "")
    # A link list inside an article says nothing about the article's blocks around it.
    known = knows_language(blocks)
    labels = [first_label(b, known) for b in blocks]
    before: list[bool | None] = []
    last: dict[int, bool] = {}
    for block, label in zip(blocks, labels, strict=True):
        if label or label is False and not block.outside and not block.in_article:
            last[block.part] = label
        before.append(last.get(block.part))
    after: list[bool | None] = []
    last = {}
    for block, label in zip(reversed(blocks), reversed(labels), strict=True):
        if label or label is False and not block.outside and not block.in_article:
            last[block.part] = label
        after.append(last.get(block.part))
    kept = []
    for block, label, prev, following in zip(blocks, labels, before, reversed(after), strict=True):
        if label is None:
            near = [x for x in (prev, following) if x is not None]
            # Without a decided neighbour, or between two that differ, the page's own marking decides.
            label = near[0] if near and all(x == near[0] for x in near) else block.in_article
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with a last column ``text``. A null html gives an empty
    text; rows that repeat a page are treated alike."""
    pages = pages.drop("text")
    at = pages.columns.index("html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = pa.array([main_text(h) for h in part.column(at).to_pylist()], pa.string())
                yield pa.record_batch([*part.columns, texts], names=[*part.schema.names, "text"])

    return pages.mapInArrow(run, StructType([*pages.schema.fields]).add("text", StringType()))
