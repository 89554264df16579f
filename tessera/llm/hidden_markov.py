"""Likelihood of texts under a hidden Markov language model.

States emit word classes: the most frequent words are classes of their own, the others share one
by their last letters, and a word is drawn from its class by its share of the class's count. With
one state this is the smoothed word-frequency model; more states let the text so far tell which
words to expect. Baum-Welch counts are summed over all learning texts, and the scaled forward
recursion gives the exact probability of each whole text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.words import draw, words_of

SMOOTHING = 0.1
#: No word is empty, so empty bytes can stand for the end of a text.
END = b""
FREQUENT, ENDINGS = 1022, 1024
CLASSES = 2 + FREQUENT + ENDINGS
STATES, ROUNDS = 8, 5
FIRST_GUESS_DOCS = 512
SEGMENT, SEGMENTS_AT_ONCE = 256, 512
TOKENS_PER_BLOCK = 750_000


def class_of(word: bytes, frequent: dict[bytes, int]) -> int:
    """0 for the end, 1 for unknown words (given where counts are looked up), then the frequent
    words, then groups by the last three bytes."""
    return 0 if word == END else frequent.get(word) or 2 + FREQUENT + crc32(word[-3:]) % ENDINGS


@dataclass
class HiddenMarkov:
    """Chances of the first state, of the next state, and of each class in each state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log10_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each whole class sequence by the scaled forward recursion, for
        all texts in step; finished ones drop out."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        total, by_class = np.zeros(len(texts)), np.ascontiguousarray(self.emit.T)
        flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.empty(0, np.int16)
        at = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        state, live = np.tile(self.start, (len(texts), 1)), len(texts)
        for t in range(lengths.max(initial=0)):
            while lengths[live - 1] <= t:
                live -= 1
            state = (state[:live] @ self.step if t else state) * by_class[flat[at[:live] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:live] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of first states, steps and emissions over all tokens. Long texts are
        read in segments of 256 tokens, each with a first state of its own."""
        parts = sorted((t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)), key=len, reverse=True)
        first, steps, emits = np.zeros_like(self.start), np.zeros_like(self.step), np.zeros_like(self.emit)
        # Single precision serves inside a segment, where every step is scaled.
        start, step = self.start.astype(np.float32), self.step.astype(np.float32)
        by_class = np.ascontiguousarray(self.emit.T, np.float32)
        for a in range(0, len(parts), SEGMENTS_AT_ONCE):
            own = parts[a:a + SEGMENTS_AT_ONCE]
            lengths = np.array([len(p) for p in own])
            live = [int(np.count_nonzero(lengths > t)) for t in range(lengths[0])]
            padded = np.zeros((len(own), lengths[0]), np.int16)
            for i, p in enumerate(own):
                padded[i, :len(p)] = p
            seen = [padded[:n, t] for t, n in enumerate(live)]
            forward, scales = [], []
            for t, n in enumerate(live):
                now = (forward[-1][:n] @ step if t else np.tile(start, (n, 1))) * by_class[seen[t]]
                scales.append(now.sum(1, keepdims=True))
                forward.append(now / scales[-1])
            after, shares = np.ones((live[-1], len(start)), np.float32), [None] * len(live)
            for t in range(len(live) - 1, -1, -1):
                if len(after) < live[t]:
                    after = np.concatenate([after, np.ones((live[t] - len(after), len(start)), np.float32)])
                shares[t] = forward[t] * after
                if t:
                    ahead = by_class[seen[t]] * after / scales[t]
                    steps += step * (forward[t - 1][:live[t]].T @ ahead)
                    after = ahead @ step.T
            first += shares[0].sum(0)
            tokens, weight = np.concatenate(seen), np.concatenate(shares)
            for k in range(len(first)):
                emits[k] += np.bincount(tokens, weight[:, k], CLASSES)
        return first, steps, emits


def fitted(first: np.ndarray, steps: np.ndarray, emits: np.ndarray, base: np.ndarray) -> HiddenMarkov:
    """The model with the given counts. Each state starts from the ``base`` chances of the
    classes, worth 1000 tokens, and leaves unknown words (class 1) their base chance."""
    emit = emits + 1000 * base
    emit[:, 1] = 0
    emit *= (1 - base[1]) / emit.sum(1, keepdims=True)
    emit[:, 1] = base[1]
    steps, first = steps + 1, first + 1
    return HiddenMarkov(first / first.sum(), steps / steps.sum(1, keepdims=True), emit)


def first_guess(texts: list[np.ndarray], base: np.ndarray, states: int = STATES) -> HiddenMarkov:
    """States from a few hundred texts, grouped by their classes."""
    rng = np.random.default_rng(11)
    counts = np.stack([np.bincount(t, minlength=CLASSES) for t in texts]) if texts else np.zeros((1, CLASSES))
    share = np.zeros((len(counts), states))
    share[np.arange(len(counts)), rng.integers(0, states, len(counts))] = 1
    for _ in range(30):
        emit = share.T @ counts + 50 * base
        score = counts @ np.log(emit / emit.sum(1, keepdims=True) + 1e-12).T + np.log(share.mean(0) + 1e-3)
        share = np.exp(np.maximum((score - score.max(1, keepdims=True)) / 10, -50))
        share /= share.sum(1, keepdims=True)
    return fitted(share.sum(0), np.eye(states) * 100 * states, share.T @ counts, base)


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all texts; every text ends with one ``END``."""
    def count(batches):
        for b in batches:
            seen = Counter({END: len(b)})
            for t in b.text:
                seen.update(words_of(t))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(coded: DataFrame, base: np.ndarray, rounds: int = ROUNDS, states: int = STATES) -> HiddenMarkov:
    """Baum-Welch over all rows of ``coded`` (``doc_id``, ``classes``)."""
    sample = coded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_GUESS_DOCS).select("classes").collect()
    model = first_guess([np.frombuffer(r[0], np.int16) for r in sample], base, states)
    cells = states + states * states + states * CLASSES
    for _ in range(rounds):
        def gather(batches, now=model):
            total = np.zeros(cells)
            for b in batches:
                counts = now.expected([np.frombuffer(c, np.int16) for c in b.classes]) if len(b) else ()
                total += np.concatenate([c.ravel() for c in counts]) if counts else 0
            some = np.flatnonzero(total)
            yield pd.DataFrame({"cell": some, "n": total[some]})

        got = (coded.select("classes").mapInPandas(gather, "cell long, n double")
               .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        total = np.zeros(cells)
        total[got.cell] = got.n
        first, steps, emits = np.split(total, [states, states + states * states])
        model = fitted(first, steps.reshape(states, states), emits.reshape(states, CLASSES), base)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``held_out``): ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequencies) and ``score`` (by the hidden Markov model).

    Learning takes every row that is not held out. A null text is empty: it is one end. The
    vocabulary is never held whole by one task. Documents are dealt into blocks of about 750,000
    tokens, and each block gets the counts of its own words."""
    docs = docs.select("doc_id", "text", "held_out")
    counts = saved(count_words(docs.filter(~F.col("held_out"))))
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = n + SMOOTHING * (distinct + 1)
    top = counts.filter(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = {bytes(r.word): i + 2 for i, r in enumerate(top)}

    def classify(batches):
        for b in batches:
            yield b.assign(cls=[class_of(w, frequent) for w in b.word])

    counts = saved(counts.mapInPandas(classify, "word binary, n long, cls int"))
    masses = counts.groupBy("cls").agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).toPandas()
    mass = np.zeros(CLASSES)
    mass[masses.cls] = masses["mass"]
    mass[1] = SMOOTHING
    mass[0] = mass[0] or SMOOTHING

    blocks = max(1, n // TOKENS_PER_BLOCK + 1)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")

    def vocabulary(batches):
        for b in batches:
            for block, texts in b.text.groupby(b.block):
                words = {END}.union(*map(words_of, texts))
                yield pd.DataFrame({"block": block, "word": list(words)})

    known = dealt.mapInPandas(vocabulary, "block long, word binary").join(counts, "word")

    def encode(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        # A block that was read in several batches has some words twice; either row serves.
        index = dict(zip(words.word, range(len(words))))
        count = np.append(words.n.to_numpy(np.float64), 0)
        cls = np.append(words.cls.to_numpy(np.int16), np.int16(1))
        base = np.log10((count + SMOOTHING) / whole)
        inside = np.log10((count + SMOOTHING) / mass[cls])
        unknown, rows = repeat(len(words)), []
        for t in texts.text:
            tokens = words_of(t)
            tokens.append(END)
            at = np.fromiter(map(index.get, tokens, unknown), np.int64, len(tokens))
            rows.append((len(at), int(np.count_nonzero(count[at])), base[at].sum(), inside[at].sum(), cls[at].tobytes()))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "inside", "classes"])
        return out.assign(doc_id=texts.doc_id.astype("Int64").to_numpy(), held_out=texts.held_out.to_numpy())

    coded = saved(dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        encode, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, classes binary"))
    model = train(coded.filter(~F.col("held_out")), mass / mass.sum())

    @F.pandas_udf("double")
    def chance(classes: pd.Series) -> pd.Series:
        return pd.Series(model.log10_chances([np.frombuffer(c, np.int16) for c in classes]))

    return coded.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                        "base_score", (chance("classes") + F.col("inside")).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document. A tenth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", draw(F.col("doc_id"), 10) == 0))
