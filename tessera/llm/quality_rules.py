"""Filter documents by rules, the most worthwhile first.

A document is kept when no rule rejects it, so the order of the rules changes the cost and never
the result. Every task runs all rules over the first documents of its partition, measures what
each costs and how many it rejects, and then tries those with the most rejections per second
first. A document that one rule rejects never meets the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents of each partition on which all rules are measured.
SAMPLE = 200
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


class Measures:
    """What rules ask about a text. Each answer is worked out once, when it is first needed. A word
    is a maximal run of characters other than space and the control characters tab to carriage
    return; a null text has none."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(BLANKS)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of five words that the text holds twice or more, the first one
        included. Runs are numbered exactly: numbers of shorter runs are packed into new ones
        whenever the next step could exceed a long."""
        runs = self.n_words - WINDOW + 1
        if runs < 2:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in self.words), np.int64, self.n_words)
        codes, top = ids[:runs], len(seen)
        for i in range(1, WINDOW):
            if top * len(seen) >= 1 << 63:
                distinct, codes = np.unique(codes, return_inverse=True)
                top = len(distinct)
            codes, top = codes * len(seen) + ids[i:i + runs], top * len(seen)
        _, place, times = np.unique(codes, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[place] > 1)
        covered = np.zeros(self.n_words + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
        return int((covered.cumsum() > 0).sum())

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))

    @cached_property
    def n_exclamations(self) -> int:
        return self.text.count("!")

    @cached_property
    def n_echoes(self) -> int:
        """Words that equal the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: The two rules that any text must pass.
BASE_RULES = (
    Rule("few words", lambda m: m.n_words < 10),
    Rule("repeated passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
#: Signs of lists of links, advertising, encoded data and filler.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("exclamations", lambda m: 5 * m.n_exclamations > m.n_words),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.n_letters),
    Rule("echoes", lambda m: 5 * m.n_echoes > m.n_words),
    Rule("word length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("few letters", lambda m: 10 * m.n_letters < 6 * m.word_chars),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1),
)


class Cascade:
    """Rules in the order that has proved cheapest so far."""

    def __init__(self, rules: Iterable[Rule] = RULES, sample: int = SAMPLE):
        self.rules, self.left = list(rules), sample
        self.seconds, self.rejected = dict.fromkeys(self.rules, 0.0), dict.fromkeys(self.rules, 0)

    def rejects(self, text: Measures) -> bool:
        """Whether any rule rejects the text. While the sample lasts, each rule starts from a text
        of which nothing is known yet, so it is charged for all it asks."""
        if self.left <= 0:
            return any(rule.rejects(text) for rule in self.rules)
        verdict = False
        for rule in self.rules:
            fresh, began = Measures(text.text), perf_counter()
            found = rule.rejects(fresh)
            self.seconds[rule] += perf_counter() - began
            self.rejected[rule] += found
            verdict |= found
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda r: self.rejected[r] / max(self.seconds[r], 1e-9), reverse=True)
        return verdict


def judge(docs: DataFrame, measures: Iterable[str] = (), rules: Iterable[Rule] = RULES, into: str = "verdict") -> DataFrame:
    """``docs`` (``text`` and any others) with a struct ``into`` of ``kept``, whether no rule
    rejects the text, and the asked ``measures``, numbers by their names in ``Measures``. Asking
    for a measure has it worked out for every text, rejected or not.

    A null text counts as an empty one. Equal rows are separate rows. A column named ``into`` is
    replaced; all others stay."""
    measures, rules = tuple(measures), tuple(rules)

    @F.arrow_udf("struct<kept: boolean" + "".join(f", {m}: long" for m in measures) + ">")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cascade = Cascade(rules)
        for texts in batches:
            kept, numbers = [], [[] for _ in measures]
            for text in texts:
                facts = Measures(text.as_py())
                kept.append(not cascade.rejects(facts))
                for column, m in zip(numbers, measures):
                    column.append(getattr(facts, m))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.bool_()), *(pa.array(c, pa.int64()) for c in numbers)],
                                             ["kept", *measures])

    return docs.withColumn(into, run(F.col("text")))


def passing(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with the columns they came with."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return judge(row, rules=rules).filter("verdict.kept").select("row.*")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """What the rules say of every document, with the figures behind the two base rules."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judge(docs, measures).select("doc_id", "verdict.*")
            .select("doc_id", *measures, failed.alias("base_failed"), "kept"))
