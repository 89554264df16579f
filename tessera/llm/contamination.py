"""Benchmark passages in training text, found in spite of small edits.

An item may differ from the text by a budget of k edits. Cut into k + 1 pieces, at least one of
them must then stand in the text unchanged. All pieces are searched for at once; where one is
found, Myers' bit-parallel method measures the edit distance of the whole item around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One edit is allowed for so many characters of an item; pieces are about as long.
CHARS_PER_EDIT = 20
#: An item under this many characters is often part of longer words by chance, so by default it
#: must begin and end where words do.
WHOLE_WORDS_UNDER = 40
ITEMS_AT_ONCE = 50_000
HITS = "array<struct<item_id:long,start:int,end:int,distance:int>>"


def plain(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join(text.lower().split()) if text else ""


def best_end(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the best match of the whole item that begins anywhere in ``text``, the
    first of equals; nothing if it takes more edits than ``budget``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, None
    for j, c in enumerate(text):
        eq = masks.get(c, 0)
        x = eq | down
        d = (((x & up) + up) ^ up) | x
        plus, minus = down | ~(d | up) & full, up & d
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(d | plus) & full, plus & d
        if score <= budget and (best is None or score < best[0]):
            best = (score, j + 1)
    return best


def between_words(text: str, at: int) -> bool:
    """Whether no word of ``text`` goes on across ``at``."""
    return at in (0, len(text)) or not (text[at - 1].isalnum() and text[at].isalnum())


def whole_words(item: str, text: str, at: int, budget: int) -> tuple[int, int, int] | None:
    """(distance, start, end) of the best match of ``item`` near ``at`` that cuts no word of
    ``text``; nothing if it takes more edits than ``budget``, which is 0 or 1."""
    best = None
    for start in range(max(0, at - budget), min(len(text), at + budget) + 1):
        if not between_words(text, start):
            continue
        for end in range(max(start, start + len(item) - budget), min(len(text), start + len(item) + budget) + 1):
            if between_words(text, end):
                part = text[start:end]
                same = len(commonprefix((item, part)))
                tail = len(commonprefix((item[same:][::-1], part[same:][::-1])))
                distance = max(len(item), len(part)) - same - tail
                if distance <= budget and (best is None or (distance, abs(start - at)) < (best[0], abs(best[1] - at))):
                    best = distance, start, end
    return best


class Passages:
    """Items with their pieces, ready to be searched for. Items of fewer than
    ``whole_words_under`` characters match whole words only."""

    def __init__(self, items: list[tuple[int, str]], whole_words_under: int = WHOLE_WORDS_UNDER):
        self.whole_words_under = whole_words_under
        self.items = sorted({(i, t) for i, text in items if (t := plain(text))})
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(self.items):
            parts = len(text) // CHARS_PER_EDIT + 1
            cuts = [len(text) * p // parts for p in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, distance) of each passage in the text, in positions of its
        lower-case form with single spaces."""
        text = plain(text)
        found: list[tuple[int, int, int, int]] = []
        if not len(self.pieces) or not text:
            return found
        done: dict[int, int] = {}
        for last, (length, owners) in self.pieces.iter(text):
            for k, offset in owners:
                item_id, item = self.items[k]
                at = last + 1 - length - offset
                if last < done.get(k, 0):
                    continue
                budget = len(item) // CHARS_PER_EDIT
                if len(item) < self.whole_words_under:
                    if not (hit := whole_words(item, text, at, budget)):
                        continue
                    distance, start, end = hit
                elif at >= 0 and text.startswith(item, at):
                    start, end, distance = at, at + len(item), 0
                else:
                    low = max(0, at - budget)
                    window = text[low:max(0, at + len(item) + budget)]
                    if not (hit := best_end(item, window, budget)):
                        continue
                    distance, stop = hit
                    back = best_end(item[::-1], window[:stop][::-1], budget)
                    start, end = low + stop - (back[1] if back else len(item)), low + stop
                found.append((item_id, start, end, distance))
                done[k] = end
        return found


def passages(items: DataFrame, text: Column, whole_words_under: int) -> Column:
    """The passages of ``items`` in each whole text; none in a null or empty one."""
    shared = SparkSession.active().sparkContext.broadcast([tuple(r) for r in items.collect()])

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = Passages(shared.value, whole_words_under)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "end", "distance"), h)) for h in search.find(t)] for t in texts],
                            dtype=object)

    return find(text)


def in_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items that have an id and a text, in blocks of about 50,000."""
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    blocks = items.count() // ITEMS_AT_ONCE + 1
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) for b in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, whole_words_under: int = WHOLE_WORDS_UNDER) -> DataFrame:
    """(``doc_id``, ``item_id``, ``start``, ``end``, ``distance``) of each benchmark passage in
    ``docs``. The benchmark is the query set: it is taken in blocks, and every block is searched
    for in all documents. Items with a null id or text are left out; repeated items count once.
    Items of fewer than ``whole_words_under`` characters must begin and end where words do; 0 lets
    every item begin and end anywhere."""
    return reduce(DataFrame.unionByName, [
        docs.select("doc_id", F.inline(passages(items, F.col("text"), whole_words_under))) for items in in_blocks(benchmark)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, whole_words_under: int = WHOLE_WORDS_UNDER) -> DataFrame:
    """The documents that hold no benchmark passage (see ``find_leaks``), null and empty texts
    among them."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    for items in in_blocks(benchmark):
        docs = docs.filter(F.size(passages(items, F.col("text"), whole_words_under)) == 0)
    return docs.select(*names)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
