"""Draw the documents that look most like a target text, by importance resampling.

Words fall into hashed buckets. A bucket's gain is the log ratio of its share in the target to its
share in all documents, so a document's summed gains say how much likelier the target would have
produced it. Noise from a Gumbel distribution turns the highest scores into a weighted draw
without replacement. Only the exact score at which the draw ends has to be known: each step takes
the median of what every partition has left, weighs these medians by those rows and drops the side
on which the end can't lie, at least a quarter of the rows. Only drawn documents are sorted.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.words import LOWER, UPPER
from tessera.operators.ordering import ordered_position

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Keys that may be left when the driver picks the last one among them.
FEW = 10_000

#: Bytes of words: digits, letters and everything beyond ASCII. All others separate words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))


def feature_buckets(text: str | None, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest`` words in it. A
    null text has none."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []
    runs = [words, *(list(map(b" ".join, zip(*(words[i:] for i in range(n))))) for n in range(2, longest + 1))]
    hashes = np.fromiter((crc32(x) for run in runs for x in run), np.uint32, sum(map(len, runs)))
    return len(words), hashes % np.uint32(buckets)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """How many features of the one text column of ``texts`` fall into each ``bucket``: ``n``.
    Every task counts its own texts first."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column(0):
                np.add.at(total, feature_buckets(text.as_py(), longest, buckets)[1], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in ``target`` to its share in
    ``docs``, rounded down. Each bucket counts as many features more as make the sums differ by
    ``buckets``, so none is empty."""
    shares = []
    for texts in (docs, target):
        counts = np.zeros(buckets, np.int64)
        for r in bucket_counts(texts, longest, buckets).collect():
            counts[r.bucket] = r.n
        shares.append(((counts + 1).astype(float), float(counts.sum() + buckets)))
    (s, all_s), (t, all_t) = shares
    return np.floor(1000 * np.log(t * all_s / (s * all_t))).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousandfold Gumbel draw for a document, rounded down, that depends on ``seed`` and its id
    only. A null id draws like an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((h + F.lit(0.5)) / F.lit(4294967296.0))))


def nth_largest(keys: DataFrame, wanted: int) -> tuple[int, int] | None:
    """The ``wanted``-th largest of the pairs of longs in ``keys`` (its first two columns), repeats
    counted; None if there are fewer. No partition is sorted as a whole and none moves.

    A pass tells each partition a pivot. The partition counts its keys above and at the pivot, and
    takes the medians of those above and of those below, for the next pass. Weighted by the keys
    they stand for, the middle one of these medians has a quarter of the keys on either side."""
    a, b = keys.columns[:2]

    def weigh(pivot):
        def run(batches):
            parts = [np.stack([c.to_numpy() for c in x.columns], axis=1) for x in batches if x.num_rows]
            k = np.concatenate(parts) if parts else np.empty((0, 2), np.int64)
            above = (k[:, 0] > pivot[0]) | (k[:, 0] == pivot[0]) & (k[:, 1] > pivot[1]) if pivot else np.ones(len(k), bool)
            same = (k == pivot).all(axis=1) if pivot else np.zeros(len(k), bool)
            rows = [("at", int(same.sum()), None, None)]
            for side, rest in (("above", k[above]), ("below", k[~above & ~same])):
                if len(rest):
                    middle = np.lexsort((rest[:, 1], rest[:, 0]))[len(rest) // 2]
                    rows.append((side, len(rest), *map(int, rest[middle])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["side", "n", "a", "b"])
        return run

    left, pivot = keys.select(a, b), None
    while True:
        found = left.mapInArrow(weigh(pivot), "side string, n long, a long, b long").collect()
        n = {side: sum(r.n for r in found if r.side == side) for side in ("above", "at", "below")}
        if n["above"] < wanted <= n["above"] + n["at"]:
            return pivot
        side = "above" if wanted <= n["above"] else "below"
        if side == "below":
            wanted -= n["above"] + n["at"]
        if wanted > n[side] or wanted < 1:
            return None
        if pivot:
            x, y = map(F.lit, pivot)
            beyond = (F.col(a) > x) | (F.col(a) == x) & (F.col(b) > y)
            before = (F.col(a) < x) | (F.col(a) == x) & (F.col(b) < y)
            left = left.filter(beyond if side == "above" else before)
        if n[side] <= FEW:
            return tuple(sorted(map(tuple, left.collect()), reverse=True)[wanted - 1])
        medians = sorted((r.a, r.b, r.n) for r in found if r.side == side)
        half = np.searchsorted(np.cumsum([m[2] for m in medians]), n[side] / 2)
        pivot = medians[half][:2]


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` (``text`` and any others) with ``n_words``, ``n_features`` and ``weight``, the
    summed gains of its features against the texts of ``target`` (``text``). Null and blank texts
    weigh 0. Columns of the input named like an added one are replaced."""
    gains = bucket_gains(docs.select("text"), target.select("text"), longest, buckets)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            words, hit = feature_buckets(text.as_py(), longest, buckets)
            found[i] = words, len(hit), gains[hit].sum()
        return pa.StructArray.from_arrays(list(map(pa.array, found.T.copy())), ["n_words", "n_features", "weight"])

    # The input row is one struct, so none of its names can clash with those used here.
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_features", "weight")]
    return docs.select(F.struct(*kept).alias("row"), weigh("text").alias("found")).select("row.*", "found.*")


def draw_documents(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` (``doc_id``, ``n_words``, ``weight`` and any others) with ``score``, weight plus
    noise, and ``rank``: 1, 2, 3... for the drawn documents, highest score first, null for the
    rest. Of those with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded
    down.

    Ties go to the smaller id, a null id last. Equal rows are separate rows, and one of them may
    be drawn without the other. Columns of the input named like an added one are replaced. All
    columns are stored once on the way, so leave out the text if it isn't needed."""
    row = F.struct(*[F.col(f"`{c}`") for c in weighed.columns if c not in ("score", "rank")]).alias("row")
    scored = saved(weighed.select(row)
                   .withColumn("score", F.col("row.weight") + gumbel_noise(F.col("row.doc_id"), seed))
                   .withColumn("turn", -F.coalesce(F.col("row.doc_id"), F.lit(2 ** 63 - 1)).cast("long"))
                   .withColumn("enough", F.col("row.n_words") >= least_words))
    able = scored.filter("enough")
    wanted = able.count() * percent // 100
    last = nth_largest(able.select("score", "turn"), wanted)
    undrawn = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select("row.*", "score", undrawn)
    x, y = map(F.lit, last)
    drawn = F.col("enough") & ((F.col("score") > x) | (F.col("score") == x) & (F.col("turn") >= y))
    ranked = ordered_position(scored.filter(drawn), [F.desc("score"), F.desc("turn")], out="place")
    rank = F.when(F.col("place") <= wanted, F.col("place")).cast("long").alias("rank")
    return (ranked.select("row.*", "score", rank)
            .unionByName(scored.filter(~drawn).select("row.*", "score", undrawn)))


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for their likeness to the benchmark
    texts, with the score of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{root}/benchmark.parquet").select("text")
    return (draw_documents(weigh_documents(docs, target).drop("text"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
