"""Near-duplicate embeddings: sign hashing finds candidates, exact cosines decide.

A random hyperplane splits close vectors with a chance that falls with their angle. The signs of
several planes name a bucket; several tables of buckets make a miss unlikely. Inside a bucket all
cosines are taken in double precision. Links are summed where they are found, so a large group of
near copies never becomes a table of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import component_labels

COSINE = 0.95
#: Chance of finding a pair that is exactly at the threshold; closer pairs are surer.
RECALL = 0.98
BLOCK = 1000
ROWS_AT_ONCE = 20_000


def tables_needed(bits: int, cosine: float = COSINE, recall: float = RECALL) -> int:
    """Tables of ``bits`` planes after which a pair at ``cosine`` has shared a bucket with the
    chance ``recall``."""
    together = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return 1 if together >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def sign_buckets(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of every row in each table, as one integer that also names the table."""
    planes = np.random.default_rng([vectors.shape[1], bits]).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << bits)


def bucket_links(unit: np.ndarray, buckets: np.ndarray, table: int, copies: np.ndarray, first: int,
                 cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Within one bucket of ``table``: how many vectors each row links with (their copies
    counted), and the smallest row it is linked to, directly or not. Rows from ``first`` on are a
    second block, which is compared with the first only; 0 compares all with all. Pairs that
    share a bucket of an earlier table were counted there."""
    n = len(unit)
    links, label = np.zeros(n, np.int64), np.arange(n)
    found = []
    for a in range(0, first or n, 256):
        rows = np.arange(a, min(a + 256, first or n))
        i, j = np.nonzero(unit[rows] @ unit[first:].T >= cosine)
        i, j = rows[i], j + first
        i, j = i[i < j], j[i < j]
        new = np.ones(len(i), bool)
        for t in range(table):
            new &= buckets[i, t] != buckets[j, t]
        i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        found.append((i, j))
    while True:
        before = label.copy()
        for i, j in found:
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
        if (before == label).all():
            return links, label


def in_shares(spots: DataFrame) -> DataFrame:
    """Deal the vectors of each bucket into pairs of blocks, and those into shares that are
    compared in one go. ``spots`` has ``rep``, ``table``, ``bucket`` and ``width``. A row is
    copied once for each block of its bucket, so the shares are as many as these copies need."""
    crowds = (spots.groupBy("bucket", "width").agg(F.count("*").alias("_n")).filter("_n > 1")
              .withColumn("blocks", F.ceil(F.col("_n") / BLOCK).cast("int")).checkpoint())
    copies = crowds.agg(F.sum(F.col("_n") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    return (spots.join(crowds, ["bucket", "width"]).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("rep", "table", "bucket", "width", "own", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"))
            .withColumn("share", F.pmod(F.xxhash64("bucket", "width", "low", "high"), F.lit(copies // ROWS_AT_ONCE + 1))))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Per vector of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` (other vectors at
    ``cosine`` or more), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is its own).

    A null, empty or zero embedding, or one with a null or non-finite component, links with
    nothing, and neither does a vector without an id; vectors of different lengths do not link.
    A row that repeats another's id and embedding is the same vector and returned once. Equal
    embeddings are hashed once. The number of planes follows the logarithm of the row count, and
    a bucket of over 1000 vectors is compared block by block in separate tasks."""
    usable = (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    print_a, print_b = F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    rows = vectors.select("vec_id", "embedding", print_a.alias("_a"), print_b.alias("_b"),
                          F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("_usable"))
    ids = rows.select("vec_id", "_a", "_b", "_usable").distinct().checkpoint()
    groups = (ids.filter("_usable").groupBy("_a", "_b")
              .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    n = max(2, ids.count())
    bits = max(8, math.ceil(math.log2(n)))
    tables = tables_needed(bits, cosine, recall)

    def sign(batches):
        for b in batches:
            for _, same in b.groupby(b.embedding.map(len)):
                x = np.stack(same.embedding.to_numpy()).astype(np.float64)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame({"rep": same.rep, "copies": same.copies, "unit": [r.tobytes() for r in x],
                                    "buckets": list(sign_buckets(x, bits, tables))})

    one_each = rows.filter("_usable").join(groups.withColumnRenamed("rep", "vec_id"), ["_a", "_b", "vec_id"])
    signed = (one_each.dropDuplicates(["_a", "_b"]).select(F.col("vec_id").alias("rep"), "copies", "embedding")
              .mapInPandas(sign, "rep long, copies long, unit binary, buckets array<long>").checkpoint())

    dealt = in_shares(signed.select("rep", F.posexplode("buckets").alias("table", "bucket"), F.length("unit").alias("width")))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        batch = batch.sort_values(["width", "bucket", "low", "high", "own", "rep"], ignore_index=True)
        buckets = np.stack(batch.buckets.to_numpy())
        rep, copies, own = batch.rep.to_numpy(), batch.copies.to_numpy(), batch.own.to_numpy()
        group = batch[["width", "bucket", "low", "high"]].to_numpy()
        table = batch.table.to_numpy()
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            low, high = group[a, 2:]
            first = int(np.searchsorted(own[a:b], high)) if low != high else 0
            if b - a < 2 or low != high and first in (0, b - a):
                continue
            unit = np.frombuffer(b"".join(batch.unit[a:b])).reshape(b - a, -1)
            links, label = bucket_links(unit, buckets[a:b], table[a], copies[a:b], first, cosine)
            some = np.flatnonzero(links)
            out.append(np.stack([rep[a:b][some], links[some], rep[a:b][label[some]]], 1))
        return pd.DataFrame(np.concatenate(out) if out else np.empty((0, 3), np.int64), columns=["rep", "links", "peer"])

    found = (dealt.join(signed, "rep").groupBy("share")
             .applyInPandas(compare, "rep long, links long, peer long").checkpoint())
    counts = found.groupBy("rep").agg(F.sum("links").alias("_links"))
    labels = component_labels(found.select(F.col("rep").alias("u"), F.col("peer").alias("v")))
    per_group = (groups.join(counts, "rep", "left").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
                 .select("_a", "_b", F.lit(True).alias("_usable"),
                         (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                         F.coalesce("component_id", "rep").alias("_component")))
    component = F.coalesce("_component", "vec_id")
    return (ids.join(per_group, ["_a", "_b", "_usable"], "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings: links at a cosine of 0.95 or more, and their groups."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
