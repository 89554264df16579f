"""Language of a text by prediction by partial matching.

Each language has a tree of contexts of up to three bytes with counts of the byte that follows.
The cost of a byte is its code length in the longest context that the language has; a context
escapes to the next shorter one for bytes it has not seen. The counts are frozen after learning,
so the code length of every run that any language has seen is worked out once. The language that
codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import draw

LONGEST = 3
#: Trees are learned from about this many bytes of text in all, shared evenly by the languages. A
#: language with less text than its share gives all of it. This bounds the size of the trees.
SAMPLE_BYTES = 16_000_000
BYTES_AT_ONCE = 65_536


def runs_of(text: str) -> np.ndarray:
    """For every byte of a text, the number made of the three bytes before it and itself. The
    text begins after three zero bytes."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    s = np.zeros(LONGEST + len(raw), np.uint32)
    s[LONGEST:] = raw
    return (s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:]


def sampled(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """(``text``, ``lang``) of the documents to learn from: of each language as large a share as
    fits, drawn by a hash of the text and, if there is one, of ``doc_id``. Rows with a null text or
    language are left out."""
    marks = [c for c in ("doc_id", "text") if c in docs.columns]
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", *marks)
    sizes = {r.lang: r.size for r in known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    share = sample_bytes / max(1, len(sizes))
    large = {lang: share / size for lang, size in sizes.items() if size > share}
    if not large:
        return known
    chance = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("lang")], F.lit(1.0))
    return known.filter(F.xxhash64(*marks) / F.lit(2.0 ** 64) + 0.5 <= chance)


def count_runs(docs: DataFrame) -> DataFrame:
    """(``lang``, ``run``, ``n``): how often each run of four bytes occurs in the texts of a
    language."""
    def count(batches):
        for b in batches:
            for lang, texts in b.text.groupby(b.lang):
                run, n = np.unique(np.concatenate([runs_of(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": run.astype(np.int64), "n": n})

    return (docs.mapInPandas(count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and the places of those."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, at[known]


class ContextTrees:
    """Code lengths in bits, by length of context, of all runs that were seen, for each language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``lang``, ``run`` and ``n``."""
        self.langs = sorted(counts.lang.unique())
        #: Per length of context: runs, their bits, contexts, and the bits of leaving them.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        if not self.langs:
            return
        run, times = counts.run.to_numpy().astype(np.uint32), counts.n.to_numpy()
        lang = np.searchsorted(self.langs, counts.lang.to_numpy())
        keys, chance = None, None
        for length in range(LONGEST + 1):
            shorter_keys, shorter = keys, chance
            keys, place = np.unique(run & np.uint32(256 ** (length + 1) - 1), return_inverse=True)
            n = np.zeros((len(keys), len(self.langs)))
            np.add.at(n, (place, lang), times)
            contexts, place = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, place, n)
            np.add.at(distinct, place, n > 0)
            # A context with d distinct bytes among n escapes with the chance d / (n + d).
            leave = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
            below = shorter[np.searchsorted(shorter_keys, keys & np.uint32(256 ** length - 1))] if length else 1 / 256
            chance = n / np.maximum(total + distinct, 1)[place] + leave[place] * below
            self.levels.append((keys, -np.log2(chance).astype(np.float32), contexts, -np.log2(leave).astype(np.float32)))

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        runs, bits = runs_of(text), np.zeros(len(self.langs))
        for i in range(0, len(runs), BYTES_AT_ONCE):
            rest = runs[i:i + BYTES_AT_ONCE]
            for length in range(LONGEST, -1, -1):
                keys, cost, contexts, leaving = self.levels[length]
                known, at = find(keys, rest)
                bits += cost[at].sum(0, dtype=np.float64)
                rest = rest[~known]
                if not len(rest):
                    break
                bits += leaving[find(contexts, rest >> np.uint32(8))[1]].sum(0, dtype=np.float64)
                rest = rest & np.uint32(256 ** length - 1) if length else rest
            else:
                bits += 8 * len(rest)
        return bits


def learn_languages(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """Trees from a sample of the texts that have a language, see ``sampled``."""
    return ContextTrees(count_runs(sampled(docs, sample_bytes)).toPandas().sort_values(["lang", "run"]))


def language(trees: ContextTrees, text: Column) -> Column:
    """``lang`` (``und`` for a null text, one without letters, or if nothing was learned) and
    ``score``, the chance of that language against the others given the whole text. Of languages
    with equal code lengths the first by name wins."""
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def tell(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for t in texts:
            if not t or not known.langs or not any(map(str.isalpha, t)):
                out.append(("und", 0.0))
                continue
            bits = known.code_lengths(t)
            best = int(bits.argmin())
            out.append((known.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return tell(text)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = draw(F.col("doc_id"), 4) == 2
    trees = learn_languages(docs.filter(~held_out))
    return (docs.withColumn("found", language(trees, F.col("text")))
            .select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"))
