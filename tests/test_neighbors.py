"""The neighbour search against brute force, and the jobs built on it."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import wine

SCHEMA = "id long, features array<double>, label int, fold int"


def rows_of(rng, n, first=0):
    """Made-up clusters of unequal size, some far away, a third of the rows copies of one."""
    centre = rng.choice([0, 40, 1000], n, p=[.6, .35, .05])[:, None]
    x = np.round(4 * (rng.normal(size=(n, 3)) * [1, 3, .3] + centre)) / 4  # exact in binary, so that ties are ties
    x[::3] = x[0]
    return [(first + i, v.tolist(), int(rng.integers(3)), int(rng.integers(4))) for i, v in enumerate(x)]


def brute(queries, train, k, metric, mode):
    out = {}
    for qid, q, _, fold in queries:
        for g in (sorted({t[3] for t in train}) if mode == "grouped" else [-1 if mode == "exclude" else 0]):
            rows = [t for t in train if mode == "all" or (t[3] == g if mode == "grouped" else t[3] != fold)]
            d = [np.subtract(q, t[1]) for t in rows]
            far = [float(np.sqrt((x * x).sum()) if metric == "euclidean" else np.abs(x).sum()) for x in d]
            near = sorted((round(f, 9), t[0], t[2]) for f, t in zip(far, rows))[:k]
            out.update({(qid, metric, g, i): x for i, x in enumerate(near, 1)})
    return out


def test_learning_curve(spark, small):
    got = {r.step: r for r in wine.wine_learning_curve(spark, small).collect()}
    data = [(r.sample_id, r.features, r.label, 0) for r in wine.complete(wine.samples(spark, small)).collect()]
    test = [d for d in data if d[0] % 5 == 0]
    for step in range(1, 11):
        train = [d for d in data if d[0] % 5 and d[0] // 5 % 10 < step]
        assert got[step].train_rows == len(train)
        near, right = brute(test, train, 5, "euclidean", "all"), 0
        for t in test:
            votes = [near[t[0], "euclidean", 0, i][2] for i in range(1, 6) if (t[0], "euclidean", 0, i) in near]
            right += bool(votes) and min(set(votes), key=lambda c: (-votes.count(c), c)) == t[2]
        assert got[step].accuracy == (pytest.approx(right / len(test)) if train else None)


def test_nested_confusion(spark, small):
    got = wine.wine_nested_confusion(spark, small).collect()
    data = wine.complete(wine.samples(spark, small))
    sizes = {r.label: r["count"] for r in data.groupBy("label").count().collect()}
    assert len(got) == len(sizes) ** 2
    for c, n in sizes.items():
        assert sum(r.n_clean for r in got if r.actual == c) == sum(r.n_noisy for r in got if r.actual == c) == n
    folds = {r[0]: r[1] for r in data.groupBy(F.col("sample_id") % 5).count().collect()}
    right = sum(round(r.accuracy * folds[r.fold]) for r in wine.wine_nested_cv(spark, small).collect())
    assert sum(r.n_clean for r in got if r.actual == r.predicted) == right


@pytest.mark.parametrize("search", [
    lambda spark, root: wine.holdout_neighbors(spark, root, 3), lambda spark, root: wine._cv_votes(spark, root, 10, 3),
    lambda spark, root: wine.fold_neighbors(wine.complete(wine.samples(spark, root)), 5, 3)], ids=["holdout", "folds", "nested"])
def test_samples_stay_off_the_driver(spark, small, search):
    """The true labels are as many as the samples. They join by a shuffle; only the table of cells, and
    that on both sides of the search, is broadcast."""
    assert search(spark, small)._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 2
