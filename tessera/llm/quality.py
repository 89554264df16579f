"""Document quality from a factorisation machine.

The machine scores hashed word shares and structure statistics with a linear term and all their
pairwise interactions. Interactions are low rank, so their sum over pairs costs one pass:
half of (square of the sum minus sum of the squares) per factor.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import draw, words_of

WORD_SLOTS = 512
FIT_ROWS = 8192
FACTORS = 8

#: Byte classes: 0 letters in lower case and bytes beyond ASCII, 1 upper case, 2 digits,
#: 3 white space, 4 full stop and comma, 5 other punctuation, 6 control characters.
CLASSES = np.zeros(256, np.uint8)
CLASSES[:32] = 6
CLASSES[33:65] = CLASSES[91:97] = CLASSES[123:127] = 5
CLASSES[65:91], CLASSES[48:58], CLASSES[[9, 10, 11, 12, 13, 32]], CLASSES[[44, 46]] = 1, 2, 3, 4
STATS = 16


def text_features(text: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed word shares (square roots, so rare words count), then structure statistics, then
    the table's own length of the text. A null or blank text has zeros but for its flag."""
    out = np.zeros(WORD_SLOTS + STATS, np.float32)
    stats = out[WORD_SLOTS:]
    stats[0] = np.log1p(n_chars) / 10 if n_chars is not None and n_chars >= 0 else 0
    words = words_of(text)
    if not words:
        stats[1] = 1
        return out
    h = np.fromiter(map(crc32, words), np.uint32, len(words))
    out[:WORD_SLOTS] = np.sqrt(np.bincount(h % WORD_SLOTS, minlength=WORD_SLOTS) / len(h))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    stats[2:9] = np.bincount(CLASSES[raw], minlength=7) / len(raw)
    stats[9] = np.log1p(len(words)) / 10
    stats[10] = len(set(words)) / len(words) ** 0.8
    stats[11] = np.mean(h[1:] == h[:-1]) if len(h) > 1 else 0
    stats[12] = len(raw) / len(words) / 10
    stats[13] = np.count_nonzero(raw == 10) / len(words)
    stats[14] = np.count_nonzero(raw == 124) / len(words)
    stats[15] = np.count_nonzero(CLASSES[raw] == 5) / len(words)
    return out


class FactorisationMachine:
    """Logistic factorisation machine over dense rows, fitted with Adam on seeded batches."""

    def __init__(self, width: int, factors: int = FACTORS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(width, np.float32), np.ones(width, np.float32)
        self.bias = np.zeros(1, np.float32)
        self.linear = np.zeros(width, np.float32)
        self.factors = rng.normal(0, 0.01, (width, factors)).astype(np.float32)

    def _raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x @ self.factors
        pairs = 0.5 * ((sums ** 2).sum(1) - (x ** 2) @ (self.factors ** 2).sum(1))
        return self.bias[0] + x @ self.linear + pairs, sums

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z, _ = self._raw(np.clip((x - self.mean) / self.scale, -8, 8))
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 25, batch: int = 256,
            rate: float = 0.003, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        """Fit to rows ``x`` with labels ``y``; no rows leave every score at 0.5."""
        if not len(x):
            return self
        self.mean, self.scale = x.mean(0), x.std(0) * np.sqrt(x.shape[1]) / 6 + 1e-3
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        rng, step = np.random.default_rng(seed), 0
        params = [self.bias, self.linear, self.factors]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for rows in (order[i:i + batch] for i in range(0, len(x), batch)):
                b, step = x[rows], step + 1
                z, sums = self._raw(b)
                error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)).astype(np.float32)
                grads = [error.sum(keepdims=True), error @ b + decay * self.linear,
                         b.T @ (error[:, None] * sums) - (error @ b ** 2)[:, None] * self.factors
                         + decay * self.factors]
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit to at most ``fit_rows`` labelled documents, drawn by a hash of their ids. ``labels``
    has ``doc_id`` and ``quality``; rows with a null in either are left out, and a document
    labelled twice counts once, as the higher label."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")

    def featurise(batches):
        for b in batches:
            yield pd.DataFrame({"x": [text_features(t, _number(n)).tobytes() for t, n in zip(b.text, b.n_chars)],
                                "y": b.quality.astype("int32"), "doc_id": b.doc_id})

    got = rows.mapInPandas(featurise, "x binary, y int, doc_id long").toPandas().sort_values(["doc_id", "x"])
    x = np.frombuffer(b"".join(got.x), np.float32).reshape(len(got), WORD_SLOTS + STATS)
    return FactorisationMachine(WORD_SLOTS + STATS).fit(x, got.y.to_numpy(np.float32))


def _number(n) -> float | None:
    return None if n is None or n != n else float(n)


def quality_score(model: FactorisationMachine, text: Column, n_chars: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and blank texts are scored as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i in range(0, len(texts), 512):
            x = np.stack([text_features(t, _number(n)) for t, n in zip(texts[i:i + 512], lengths[i:i + 512])])
            out[i:i + 512] = model.score(x)
        return pd.Series(out)

    return score(text, n_chars.cast("double"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is 0.5 or more, learned from all of ``labels``."""
    model = fit_quality(docs, labels)
    names = [F.col(f"`{c}`") for c in docs.columns]
    return docs.filter(quality_score(model, F.col("text"), F.col("n_chars")) >= 0.5).select(*names)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document. A third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    held_out = draw(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, labels.filter(~held_out))
    return (docs.withColumn("score", quality_score(model, F.col("text"), F.col("n_chars")))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
