import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import wine
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL_CASES = [(n, getattr(wine, n.upper() + "_SQL")) for n in [
    "wine_feature_matrix", "wine_standardize", "wine_knn_neighbors", "wine_knn_classify",
    "wine_knn_sweep", "wine_cross_val_scores", "wine_knn_grid_search", "wine_class_histogram",
    "wine_box_stats", "wine_pair_density"]]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(wine, name)(spark, root), duck(root), sql)


def _complete(spark, root):
    rows = wine.complete(wine.samples(spark, root)).collect()
    return {r.sample_id: (np.array(r.features), r.label) for r in rows}


def _brute_votes(data, queries, train_ids, k, metric="euclidean"):
    out = {}
    for q in queries:
        x = data[q][0]
        d = []
        for t in train_ids:
            diff = x - data[t][0]
            dist = math.sqrt(float((diff * diff).sum())) if metric == "euclidean" else float(np.abs(diff).sum())
            d.append((dist, t))
        d.sort()
        labels = [data[t][1] for _, t in d[:k]]
        counts = {}
        for lab in labels:
            counts[lab] = counts.get(lab, 0) + 1
        out[q] = min(counts, key=lambda c: (-counts[c], c))
    return out


def test_nested_cv_matches_brute_force(spark, small):
    data = _complete(spark, small)
    ids = sorted(data)
    fold = {i: i % 5 for i in ids}
    want = {}
    for i in range(5):
        v = (i + 1) % 5
        tr = [x for x in ids if fold[x] not in (i, v)]
        va = [x for x in ids if fold[x] == v]
        best = None
        for metric in ("euclidean", "manhattan"):
            for k in range(1, 11):
                votes = _brute_votes(data, va, tr, k, metric)
                acc = sum(votes[q] == data[q][1] for q in va) / len(va)
                if best is None or acc > best[0]:
                    best = (acc, metric, k)
        te = [x for x in ids if fold[x] == i]
        votes = _brute_votes(data, te, tr + va, best[2], best[1])
        want[i] = (best[1], best[2], sum(votes[q] == data[q][1] for q in te) / len(te))
    got = {r.fold: (r.best_metric, r.best_k, r.accuracy) for r in wine.wine_nested_cv(spark, small).collect()}
    assert got.keys() == want.keys()
    for f in want:
        assert got[f][:2] == want[f][:2] and math.isclose(got[f][2], want[f][2])


def test_shrink_ties_brute_force(spark, small):
    data = _complete(spark, small)
    ids = sorted(data)
    train = [i for i in ids if i % 5 != 0]
    test = [i for i in ids if i % 5 == 0]
    got = {r.sample_id: (r.predicted, r.k_used) for r in wine.wine_knn_shrink_ties(spark, small).collect()}
    for q in test:
        x = data[q][0]
        d = sorted((math.sqrt(float(((x - data[t][0]) ** 2).sum())), t) for t in train)
        k = 4
        while True:
            labs = [data[t][1] for _, t in d[:k]]
            counts = {c: labs.count(c) for c in set(labs)}
            top = max(counts.values())
            leaders = [c for c in counts if counts[c] == top]
            if len(leaders) == 1:
                break
            k -= 1
        assert got[q] == (leaders[0], k)


def test_gaussian_nb_brute_force(spark, small):
    data = _complete(spark, small)
    ids = sorted(data)
    tr = [i for i in ids if i % 5 != 0]
    X = np.array([data[i][0] for i in tr])
    y = np.array([data[i][1] for i in tr])
    eps = 1e-9 * X.var(axis=0).max()
    got = {r.sample_id: r.predicted for r in wine.wine_gaussian_nb(spark, small).collect()}
    for q in [i for i in ids if i % 5 == 0]:
        x = data[q][0]
        scores = {}
        for c in sorted(set(y)):
            Xc = X[y == c]
            var = Xc.var(axis=0) + eps
            scores[c] = math.log(len(Xc) / len(X)) - 0.5 * float(
                (np.log(2 * math.pi * var) + (x - Xc.mean(axis=0)) ** 2 / var).sum())
        assert got[q] == max(scores, key=lambda c: (scores[c], -c))


def test_split_and_fold_sizes(spark, medium):
    n = wine.complete(wine.samples(spark, medium)).count()
    s = wine.wine_exact_split(spark, medium)
    assert s.filter("split = 'test'").count() == math.floor(0.3 * n)
    assert s.select("sample_id").distinct().count() == n
    folds = {r.fold: r["count"] for r in wine.wine_assign_folds(spark, medium).groupBy("fold").count().collect()}
    q, rem = divmod(n, 5)
    assert folds == {f: q + (1 if f < rem else 0) for f in range(5)}
    again = wine.wine_assign_folds(spark, medium)
    assert again.exceptAll(wine.wine_assign_folds(spark, medium).repartition(3)).count() == 0
    st = wine.wine_stratified_folds(spark, medium).join(
        wine.complete(wine.samples(spark, medium)).select("sample_id", "label"), "sample_id")
    per = st.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in per)


def test_random_forest_importance(spark, medium):
    rows = wine.wine_random_forest_importance(spark, medium).collect()
    assert len(rows) == 13 and any(r.selected for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert rows[0].accuracy_all >= 0.9


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_nested_validation_searches_once(spark, small):
    # The search is stored, so no plan that reads it holds or repeats it.
    assert "CoGroup" not in plan_of(wine.nested_predictions(wine.complete(wine.samples(spark, small))))


def test_noise_robustness_reads_one_row_per_fold(spark, small):
    got = wine.wine_noise_robustness(spark, small)
    assert "parquet" not in plan_of(got).lower()
    rows = got.collect()
    assert sorted((r.variant, r.fold) for r in rows) == [(v, f) for v in ("clean", "noisy") for f in range(5)]
    for v in ("clean", "noisy"):
        own = [r for r in rows if r.variant == v]
        assert abs(own[0].mean_accuracy - sum(r.accuracy for r in own) / 5) < 1e-12
