"""Repeatable splits, folds and stratified folds from seeded hashes of the row key.

Every draw depends only on the seed and the key, so a result repeats across runs and
partitionings. Exact-size splits rank rows by hash with distributed running totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import seeded_hash, seeded_uniform
from tessera.operators.ordering import ordered_position


def random_split(df: DataFrame, key: str, weights: list[float], seed: int,
                 names: list[str] | None = None, out: str = "split") -> DataFrame:
    """An independent draw per row against cumulative ``weights``; sizes are approximate."""
    total = float(sum(weights))
    names = names or [str(i) for i in range(len(weights))]
    u = seeded_uniform(seed, key)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(out, expr)


def shuffled_rank(df: DataFrame, key: str, seed: int, partition_cols: list[str] | None = None,
                  out: str = "_rank") -> DataFrame:
    """0-based position of each row in a seeded shuffle (within ``partition_cols``)."""
    staged = df.withColumn("_h", seeded_hash(seed, key))
    ranked = ordered_position(staged, ["_h", key], partition_cols, out=out)
    return ranked.withColumn(out, F.col(out) - 1).drop("_h")


def exact_split(df: DataFrame, key: str, test_size: float, seed: int,
                rounding: str = "floor") -> DataFrame:
    """Exactly floor (or ceil) of test_size * n rows are 'test', chosen by a seeded shuffle."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    n = df.count()
    cut = math.floor(test_size * n) if rounding == "floor" else math.ceil(test_size * n)
    ranked = shuffled_rank(df, key, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, "test").otherwise("train")) \
        .drop("_rank")


def assign_folds(df: DataFrame, key: str, k: int, seed: int, shuffle: bool = True) -> DataFrame:
    """Contiguous folds of a seeded shuffle (or of key order): fold f has floor(n / k) rows
    plus one when f < n mod k."""
    n = df.count()
    q, rem = divmod(n, k)
    if shuffle:
        ranked = shuffled_rank(df, key, seed)
    else:
        ranked = ordered_position(df.withColumn("_o", F.col(key)), ["_o"], out="_rank") \
            .withColumn("_rank", F.col("_rank") - 1).drop("_o")
    r = F.col("_rank")
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(
        F.lit(rem) + F.floor((r - big) / max(q, 1)))
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int) -> DataFrame:
    """Folds that keep class proportions: within each class, rows in a seeded shuffle are dealt
    to folds in turn, so a class's fold counts differ by at most one."""
    ranked = shuffled_rank(df, key, seed, [label])
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")
