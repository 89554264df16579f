"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks. A linear classifier over each block's place in the page,
its links and its wording gives what it costs to call the block content or boilerplate; those
costs are capacities from a source and to a sink. Neighbours in the text and in the page tree are
tied by smoothness edges. The minimum cut is the cheapest labelling of the whole page at once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
SILENT = frozenset("head title script style noscript template textarea select button svg math iframe object canvas "
                   "audio video datalist".split())
#: Anything else ends a head that has no end tag.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head".split())
#: Elements that an element of the same group closes when its own end tag is missing.
CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
                  "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("ul ol dl table tbody article section div body main nav aside".split())

#: Parts of names that tell how a page is laid out, not what an element holds.
STATE = re.compile(r"(?<![a-z])(?:(?:has|with|no|without)[_-][a-z]+|[a-z]+[_-](?:enabled|disabled|active|inactive|visible|open|closed|ready|on|off))"
                   r"(?![a-z])", re.I)

#: Elements that hold the content itself. Words in their names tell of the page's layout or topics.
WHOLE = frozenset("html body main article".split())
#: Evidence against a block never sums to more than one sure sign, so evidence for it still counts.
LEAST_EVIDENCE = -9.0

#: Held against every block of a page, unless that leaves the page without content.
DOUBT = 1.0

#: Evidence of each element for content (above 0) or boilerplate (below 0).
TAG_WEIGHT = {"article": 4.0, "main": 3.0, "p": 0.5, "blockquote": 0.5, "pre": 0.5, "h1": 0.5, "nav": -9.0,
              "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0, "header": -4.0, "address": -2.0}
NAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:(?P<out>ads?|advert\w*|adsense|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|"
    r"modal|overlay|newsletter|subscribe|signup|login|breadcrumbs?|related|recommended|"
    r"share|sharing|social|comments?|commentlist|disqus|respond|replies|footer|masthead|toolbar|pagination|pager|search|"
    r"skip|legal|copyright)|(?P<beside>banner|menu|nav\w*|sidebar|side|widgets?)|"
    r"(?P<into>article|post|entry|story|content|main|text|body))(?=$|[\s_-])", re.I)
#: A wrapper of the whole page is often named after what stands beside the text, so that says less.
NAMED = {"out": -9.0, "beside": -5.0}
ROLES = {"navigation": -9.0, "banner": -6.0, "contentinfo": -9.0, "complementary": -9.0, "search": -9.0, "dialog": -9.0,
         "alert": -9.0, "form": -9.0, "main": 3.0, "article": 4.0}


class Element:
    """An element with the one around it, its own evidence, and how much text is inside."""

    __slots__ = ("tag", "above", "block", "own", "chars", "evidence")

    def __init__(self, tag: str, above: int, block: int, own: float):
        self.tag, self.above, self.block, self.own = tag, above, block, own
        self.chars, self.evidence = 0, 0.0


class Block:
    """Text between two block boundaries, with the element and the block element that it ends in."""

    __slots__ = ("text", "parent", "evidence", "linked")

    def __init__(self, text: str, parent: int, linked: int):
        self.text, self.parent, self.evidence, self.linked = text, parent, 0.0, linked


class Blocks(HTMLParser):
    """Splits a page into text blocks; character references are decoded, missing end tags are
    inferred, and text that a browser does not show as prose is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0, 0.0)]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, place in elements, silent
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.pieces, self.linked = [], 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.elements[self.open[-1][1]].block, self.linked))
        self.pieces, self.linked = [], 0

    def _end_head(self, tag: str = "") -> None:
        """Close an open head before what cannot stand in it: text, or an element ``tag``."""
        if tag == "body" and self.depth["head"]:
            heads = [i for i, x in enumerate(self.open) if x[0] == "head"]
            self._close(heads[0])
        elif self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_head(tag)
        if tag not in INLINE:
            self._end_block()
        ended = CLOSED_BY_NEXT.get(tag, ())
        for i in range(len(self.open) - 1, 0, -1) if any(self.depth[t] for t in ended) else ():
            above = self.open[i][0]
            if above in ended:
                self._close(i)
                break
            if above in CONTAINERS:
                break
        if tag in VOID:
            return
        _, above, silent = self.open[-1]
        own = TAG_WEIGHT.get(tag, 0.0)
        for name, value in attrs:
            if name in ("class", "id") and value:
                found = [m.lastgroup for m in NAME_WORDS.finditer(STATE.sub(" ", value))]
                against = min((NAMED.get(f, 0.0) for f in found), default=0.0) if tag not in WHOLE else 0.0
                own += against or (1.5 if "into" in found else 0.0)
            elif name == "role" and value:
                own += ROLES.get(value.lower(), 0.0)
            elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and re.search(r"display\s*:\s*none", value):
                silent = True
        made = len(self.elements)
        self.elements.append(Element(tag, above, self.elements[above].block if tag in INLINE else made, own))
        self.depth[tag] += 1
        self.open.append((tag, made, silent or tag in SILENT))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, i: int) -> None:
        self.depth.subtract(x[0] for x in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1) if self.depth[tag] else ():
            if self.open[i][0] == tag:
                return self._close(i)
            if tag in INLINE and self.open[i][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.open[-1][2]:
            self.pieces.append(data)
            if self.depth["a"]:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._sum_evidence()

    def _sum_evidence(self) -> None:
        """Give each block the evidence of all elements around it, from the outermost inwards."""
        for b in self.blocks:
            self.elements[b.parent].chars += len(b.text)
        for e in reversed(self.elements[1:]):
            self.elements[e.above].chars += e.chars
        for e in self.elements[1:]:
            around = self.elements[e.above].evidence
            if e.tag == "main":  # never part of boilerplate, whatever the elements around it are called
                around = max(around, 0.0)
            # Some sites put one form around the whole page.
            own = e.own - TAG_WEIGHT["form"] if e.tag == "form" and 2 * e.chars > self.elements[0].chars else e.own
            e.evidence = max(LEAST_EVIDENCE, around + own)
        for b in self.blocks:
            b.evidence = self.elements[b.parent].evidence


def content_odds(block: Block) -> float:
    """Log odds that a block is content: its elements' evidence, less for links and for short
    text, more for sentences."""
    n = len(block.text)
    return (block.evidence - DOUBT - 3.0 * min(1.0, block.linked / n) + min(2.0, n / 100)
            + min(1.0, 0.5 * sum(block.text.count(c) for c in ".,;")))


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the source side of the minimum cut. A node costs
    log(1 + exp(-odds)) on the source side and log(1 + exp(odds)) on the other; each tie costs
    its weight if it is cut. Dinic's algorithm; only the difference of a node's two costs needs
    an edge."""
    n = len(odds)
    if all(o > 0 for o in odds) or all(o <= 0 for o in odds):
        return [o > 0 for o in odds]
    source, sink = n, n + 1
    to, room, edges = [], [], [[] for _ in range(n + 2)]

    def edge(a: int, b: int, forth: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, o in enumerate(odds):
        edge(source, i, o, 0.0) if o > 0 else edge(i, sink, -o, 0.0)
    for a, b, w in ties:
        edge(a, b, w, w)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[cut] ^ 1]
                del path[cut:]
            elif tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, joined by one space. White space inside a
    block is one space. A null or empty page, or one without content, gives an empty text."""
    if not html:
        return ""
    page = Blocks()
    page.feed(html)
    page.close()
    blocks = page.blocks
    ties, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            ties.append((i - 1, i, 1.0 if b.parent == blocks[i - 1].parent else 0.3))
        if last.get(b.parent, i - 1) < i - 1:
            ties.append((last[b.parent], i, 0.5))
        last[b.parent] = i
    odds = [content_odds(b) for b in blocks]
    kept = minimum_cut(odds, ties)
    if not any(kept):  # a page of a few short words
        kept = minimum_cut([o + DOUBT for o in odds], ties)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extracted(html: Column) -> Column:
    """Main text of each page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in pages], dtype=object)

    return extract(html)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return (pages.withColumn("text", extracted(F.col("html")))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
