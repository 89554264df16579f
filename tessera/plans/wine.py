"""Wine measurement workload: feature matrix, standardisation, splits and folds, Gaussian naive
Bayes, a random forest with feature selection, exact nearest-neighbour voting with its sweeps,
grid search and nested cross-validation, and the figures behind the exploratory plots."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import gaussian_noise
from tessera.operators import neighbors as nn
from tessera.operators import metrics, profile, sampling
from tessera.session import saved, source_path, write_table
from tessera.sources.tables import WINE_FEATURES, read_table

SEED = 42
PLOT_FEATURES = ["alcohol", "flavanoids", "color_intensity", "ash"]


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wine_samples")


def complete(df: DataFrame) -> DataFrame:
    """Rows with all 13 features present, as (sample_id, features, label)."""
    full = df.na.drop(subset=WINE_FEATURES)
    return full.select("sample_id", F.array(*[F.col(c).cast("double") for c in WINE_FEATURES])
                       .alias("features"), F.col("cultivar").alias("label"))


def split_mod(df: DataFrame, modulus: int = 5):
    test = F.pmod(F.col("sample_id"), F.lit(modulus)) == 0
    return df.filter(~test), df.filter(test)


def wine_feature_matrix(spark, root):
    """Complete rows as a labelled feature matrix; incomplete rows go to a quarantine list."""
    df = samples(spark, root)
    bad = df.filter(F.greatest(*[F.col(c).isNull() for c in WINE_FEATURES]))
    write_table(bad, source_path(spark, root, "tables", "wine_quarantine"))
    return complete(df)


def _train_stats(train: DataFrame):
    """Per-feature mean and population deviation over the training rows (13 pairs of numbers,
    brought to the driver as literals)."""
    cols = [F.col("features")[i] for i in range(len(WINE_FEATURES))]
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [row[f"m{i}"] for i in range(len(cols))]
    devs = [row[f"s{i}"] if row[f"s{i}"] else 1.0 for i in range(len(cols))]
    return means, devs


def wine_standardize(spark, root):
    """Z-scores of every complete row from training means and population deviations."""
    df = complete(samples(spark, root))
    means, devs = _train_stats(split_mod(df)[0])
    m, s = F.array(*[F.lit(v) for v in means]), F.array(*[F.lit(v) for v in devs])
    z = F.transform("features", lambda x, i: (x - F.get(m, i)) / F.get(s, i))
    return df.select("sample_id", z.alias("z"))


def wine_exact_split(spark, root):
    """Exactly floor(30%) of the complete rows as test, from a seeded shuffle."""
    df = complete(samples(spark, root))
    return sampling.exact_split(df, "sample_id", 0.3, SEED).select("sample_id", "split")


def wine_assign_folds(spark, root):
    """Five contiguous folds of a seeded shuffle, the first n mod 5 one row larger."""
    df = complete(samples(spark, root))
    return sampling.assign_folds(df, "sample_id", 5, SEED).select("sample_id", "fold")


def wine_stratified_folds(spark, root):
    """Five folds keeping class proportions."""
    df = complete(samples(spark, root))
    return sampling.stratified_folds(df, "sample_id", "label", 5, SEED).select("sample_id", "fold")


def gaussian_nb_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """Gaussian naive Bayes: per-class means and population variances from ``train`` plus
    1e-9 of the largest feature variance; ties go to the smallest class. The parameters are a
    bounded (classes x features) summary used as literals."""
    d = len(WINE_FEATURES)
    cols = [F.col("features")[i] for i in range(d)]
    glob = train.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    eps = 1e-9 * max(glob[f"v{i}"] or 0.0 for i in range(d))
    stats = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]).collect()
    total = sum(r.n for r in stats)
    scores = []
    for r in sorted(stats, key=lambda r: r.label):
        s = F.lit(math.log(r.n / total))
        for i in range(d):
            var = (r[f"v{i}"] or 0.0) + eps
            s = s - 0.5 * (math.log(2 * math.pi * var) +
                           (cols[i] - F.lit(r[f"m{i}"])) ** 2 / F.lit(var))
        scores.append(F.struct((-s).alias("s"), F.lit(int(r.label)).alias("c")))
    best = F.array_min(F.array(*scores))
    return test.select("sample_id", F.col("label").alias("actual"),
                       best["c"].cast("int").alias("predicted"))


def wine_gaussian_nb(spark, root):
    """Gaussian naive Bayes predictions for the test rows."""
    train, test = split_mod(complete(samples(spark, root)))
    return gaussian_nb_predict(train, test)


def _ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("sample_id").alias("id"), "features", "label")


def by_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that must not broadcast them: they are as many as the samples, however
    small their file is."""
    return rows.hint("merge")


def holdout_neighbors(spark, root, k: int, metrics=("euclidean",)) -> DataFrame:
    train, test = split_mod(complete(samples(spark, root)))
    cands = nn.knn_candidates(_ids(test), _ids(train), k, metrics)
    return cands.join(by_shuffle(test.select(F.col("sample_id").alias("query_id"),
                                             F.col("label").alias("actual"))), "query_id")


def wine_knn_neighbors(spark, root):
    """The five nearest training rows of every test row, Euclidean."""
    n = holdout_neighbors(spark, root, 5)
    return n.select("query_id", "rank", "neighbor_id", "distance")


def wine_knn_classify(spark, root):
    """Five-neighbour vote under Euclidean and Manhattan distance."""
    n = holdout_neighbors(spark, root, 5, nn.METRICS)
    return nn.vote(n, ["query_id", "metric", "actual"], k=5).select(
        F.col("query_id").alias("sample_id"), "metric", "actual", "predicted")


def wine_knn_shrink_ties(spark, root):
    """Vote from four neighbours, dropping the farthest while classes tie."""
    n = holdout_neighbors(spark, root, 4)
    return nn.shrink_ties(n, ["query_id"], 4).select(
        F.col("query_id").alias("sample_id"), "predicted", "k_used")


def wine_knn_sweep(spark, root):
    """Hold-out accuracy for every k from 3 to 29, from one neighbour search at k = 29."""
    n = holdout_neighbors(spark, root, 29)
    return nn.vote_each(n, ["query_id", "actual"], range(3, 30)).groupBy("k").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))


def fold_neighbors(df: DataFrame, folds: int, k: int, metrics=("euclidean",)) -> DataFrame:
    """For every row, its k nearest rows within each other fold (fold = sample_id mod folds):
    the lists from which any train set made of whole folds can be re-ranked exactly."""
    f = df.withColumn("fold", F.pmod(F.col("sample_id"), F.lit(folds)).cast("int"))
    cands = nn.knn_candidates(_ids(f), _ids(f).join(by_shuffle(
        f.select(F.col("sample_id").alias("id"), "fold")), "id"), k, metrics, group_col="fold")
    q = f.select(F.col("sample_id").alias("query_id"), F.col("fold").alias("query_fold"),
                 F.col("label").alias("actual"))
    return cands.join(by_shuffle(q), "query_id").filter(F.col("group") != F.col("query_fold"))


def _cv_votes(spark, root, folds: int, k_max: int) -> DataFrame:
    """For every row, its k_max nearest rows outside its own fold (fold = sample_id mod folds):
    exactly the neighbours a model trained on the other folds would use."""
    df = complete(samples(spark, root))
    f = _ids(df).withColumn("fold", F.pmod(F.col("id"), F.lit(folds)).cast("int"))
    n = nn.knn_candidates(f, f, k_max, group_col="fold", exclude_own_group=True)
    q = f.select(F.col("id").alias("query_id"), F.col("fold").alias("query_fold"),
                 F.col("label").alias("actual"))
    return n.join(by_shuffle(q), "query_id")


def wine_cross_val_scores(spark, root):
    """Ten-fold accuracy of 9-neighbour Euclidean voting, one row per fold."""
    m = _cv_votes(spark, root, 10, 9)
    v = nn.vote(m, ["query_id", "query_fold", "actual"], k=9)
    return v.groupBy(F.col("query_fold").alias("fold")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))


def wine_knn_grid_search(spark, root):
    """k from 3 to 30 by mean ten-fold accuracy of Euclidean voting."""
    m = _cv_votes(spark, root, 10, 30)
    v = nn.vote_each(m, ["query_id", "query_fold", "actual"], range(3, 31))
    per_fold = v.groupBy("k", "query_fold").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc"))
    mean = per_fold.groupBy("k").agg(F.avg("acc").alias("mean_accuracy"))
    # 28 rows: the best is found by one aggregate over them.
    best = mean.agg(F.min(F.struct((-F.col("mean_accuracy")).alias("a"), F.col("k").alias("k")))
                    .alias("b")).select(F.col("b.k").alias("_best"))
    return mean.join(F.broadcast(best), F.col("k") == F.col("_best"), "left").select(
        F.col("k").cast("int").alias("k"), "mean_accuracy",
        F.col("_best").isNotNull().alias("is_best"))


def nested_predictions(df: DataFrame, folds: int = 5, ks=range(1, 11), metrics=nn.METRICS) -> DataFrame:
    """Nested validation: for test fold i the validation fold is (i + 1) mod folds and the rest
    train; the best (metric, k) on validation (ties to the first in candidate order) is refitted
    on train plus validation and predicts fold i. One neighbour search serves every role."""
    k_max = max(ks)
    # Both roles read the stored lists: otherwise each would search again, and carry the plan of the search.
    n = saved(fold_neighbors(df, folds, k_max, metrics))
    # Validation role: queries in fold v = (i + 1) mod folds, neighbours outside {i, v}.
    val = n.withColumn("test_fold", F.pmod(F.col("query_fold") - 1, F.lit(folds))).filter(
        F.col("group") != F.col("test_fold"))
    val = nn.rerank(val, k_max, ["query_id", "metric"])
    vv = nn.vote_each(val, ["query_id", "test_fold", "actual", "metric"], ks)
    acc = vv.groupBy("test_fold", "metric", "k").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("val_acc"))
    order = F.when(F.col("metric") == metrics[0], 0).otherwise(1)
    best = acc.groupBy("test_fold").agg(F.min(F.struct(
        (-F.col("val_acc")).alias("a"), order.alias("o"), F.col("k").alias("k"),
        F.col("metric").alias("m"))).alias("b")).select(
        F.col("test_fold").alias("fold"), F.col("b.m").alias("best_metric"),
        F.col("b.k").cast("int").alias("best_k"))
    # Test role: queries in fold i, neighbours from every other fold.
    te = nn.rerank(n, k_max, ["query_id", "metric"]).join(
        F.broadcast(best), (F.col("query_fold") == F.col("fold")) & (F.col("metric") == F.col("best_metric")))
    return nn.vote(te, ["query_id", "fold", "actual", "best_metric", "best_k"], k_col="best_k")


def nested_cv(df: DataFrame, **settings) -> DataFrame:
    """Accuracy and chosen candidate of each test fold of ``nested_predictions``."""
    return nested_predictions(df, **settings).groupBy("fold", "best_metric", "best_k").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))


def wine_nested_cv(spark, root):
    """Nested cross-validation of neighbour voting over metric and k."""
    return nested_cv(complete(samples(spark, root)))


def wine_nested_confusion(spark, root, sigma: float = 0.5):
    """Confusion matrices of the nested validation summed over its test folds, on clean features and
    on features with Gaussian noise, side by side. Writes precision and recall per cultivar too."""
    df = complete(samples(spark, root))
    noisy = df.withColumn("features", gaussian_noise("features", "sample_id", sigma, SEED))
    both = nested_predictions(df).withColumn("variant", F.lit("clean")).unionByName(
        nested_predictions(noisy).withColumn("variant", F.lit("noisy")))
    counts = metrics.confusion_counts(both, ["variant"]).checkpoint()
    grid = (df.agg(F.collect_set("label").alias("cultivars"))
            .select(F.explode("cultivars").alias("actual"), "cultivars").select("actual", F.explode("cultivars").alias("predicted")))
    each = [F.sum(F.when(F.col("variant") == v, F.col("n"))).alias(f"n_{v}") for v in ("clean", "noisy")]
    matrix = grid.join(counts.groupBy("actual", "predicted").agg(*each), ["actual", "predicted"], "left").fillna(0)
    long = matrix.select(F.inline(F.array(*[F.struct(F.lit(v).alias("variant"), "actual", "predicted", F.col(f"n_{v}").alias("n"))
                                            for v in ("clean", "noisy")])))
    write_table(metrics.per_class(long, ["variant"]), source_path(spark, root, "tables", "wine_nested_report"))
    return matrix.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), "n_clean", "n_noisy")


def wine_learning_curve(spark, root, steps: int = 10, k: int = 5):
    """Hold-out accuracy of neighbour voting against the number of training rows. The training rows
    come in ``steps`` parts, each step adding one; a single search keeps the nearest rows of every
    part, from which those of any step follow."""
    train, test = split_mod(complete(samples(spark, root)))
    part = F.pmod(F.floor(F.col("id") / 5), F.lit(steps))
    near = nn.knn_candidates(_ids(test), _ids(train).withColumn("part", part), k, group_col="part")
    # A query's nearest rows of all parts fit in one row, and every step votes there.
    each = near.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("distance", "neighbor_id", "group", "neighbor_label"))).alias("near"))
    first = lambda step: F.transform(F.slice(F.filter("near", lambda n: n["group"] < step), 1, k), lambda n: n["neighbor_label"])
    votes = each.select("query_id", F.inline(F.transform(F.sequence(F.lit(1).cast("long"), F.lit(steps).cast("long")), lambda step: F.struct(
        step.alias("step"), nn.majority(first(step)).alias("predicted")))))
    right = votes.join(by_shuffle(test.select(F.col("sample_id").alias("query_id"), F.col("label").alias("actual"))), "query_id")
    accuracy = right.groupBy("step").agg(F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))
    sizes = _ids(train).groupBy((part + 1).alias("first")).agg(F.count("*").alias("rows"))
    trained = (sizes.withColumn("step", F.explode(F.sequence("first", F.lit(steps).cast("long"))))
               .groupBy("step").agg(F.sum("rows").alias("train_rows")))
    trained = spark.range(1, steps + 1).withColumnRenamed("id", "step").join(trained, "step", "left").fillna(0, ["train_rows"])
    return trained.join(accuracy, "step", "left").select(F.col("step").cast("int").alias("step"), "train_rows", "accuracy")


def wine_noise_robustness(spark, root, sigma: float = 0.5):
    """Nested validation on clean features and on features with Gaussian noise (seeded per
    sample and feature), listed together with their mean and population deviation."""
    df = complete(samples(spark, root))
    noisy = df.withColumn("features", gaussian_noise("features", "sample_id", sigma, SEED))
    parts = []
    for name, d in (("clean", df), ("noisy", noisy)):
        parts.append(nested_cv(d).withColumn("variant", F.lit(name)))
    per_fold = parts[0].unionByName(parts[1]).checkpoint()  # a row per fold, read twice
    summary = per_fold.groupBy("variant").agg(F.avg("accuracy").alias("mean_accuracy"),
                                              F.stddev_pop("accuracy").alias("std_accuracy"))
    return per_fold.join(summary, "variant").select(
        "variant", "fold", "best_metric", "best_k", "accuracy", "mean_accuracy", "std_accuracy")


def _forest_accuracy(train, test, idx: list[int], trees: int = 100, seed: int = SEED):
    cols = [F.col("features")[i].alias(f"f{i}") for i in idx]
    tr = train.select("label", *cols)
    te = test.select("label", *cols)
    asm = VectorAssembler(inputCols=[f"f{i}" for i in idx], outputCol="v")
    rf = RandomForestClassifier(numTrees=trees, seed=seed, featuresCol="v", labelCol="label")
    model = rf.fit(asm.transform(tr))
    pred = model.transform(asm.transform(te))
    acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, acc


def wine_random_forest_importance(spark, root, threshold: float = 0.15):
    """Forest importances by feature, features at or above the threshold kept, refit and the
    two hold-out accuracies compared."""
    train, test = split_mod(complete(samples(spark, root)))
    train, test = train.checkpoint(), test.checkpoint()
    idx = list(range(len(WINE_FEATURES)))
    model, acc_all = _forest_accuracy(train, test, idx)
    imp = model.featureImportances.toArray().tolist()
    keep = [i for i in idx if imp[i] >= threshold] or [max(idx, key=lambda i: imp[i])]
    _, acc_sel = _forest_accuracy(train, test, keep)
    rows = [(WINE_FEATURES[i], float(imp[i]), i in keep, float(acc_all), float(acc_sel))
            for i in idx]
    return spark.createDataFrame(rows, "feature string, importance double, selected boolean, "
                                       "accuracy_all double, accuracy_selected double")


def wine_class_histogram(spark, root):
    """Ten equal-width bins per feature and cultivar over that cultivar's range."""
    long = profile.unpivot_numeric(samples(spark, root), WINE_FEATURES, ["cultivar"], "feature")
    return profile.class_histogram(long, ["feature", "cultivar"], 10)


def wine_pair_density(spark, root, bins: int = 10):
    """Two-dimensional bin counts per pair of the four plotted features and cultivar."""
    df = samples(spark, root)
    rng = df.agg(*[F.min(c).alias(f"lo_{c}") for c in PLOT_FEATURES],
                 *[F.max(c).alias(f"hi_{c}") for c in PLOT_FEATURES]).first()
    b = {c: profile.equal_width_bins(F.col(c), F.lit(rng[f"lo_{c}"]), F.lit(rng[f"hi_{c}"]),
                                     bins) for c in PLOT_FEATURES}
    pairs = [(a, c) for i, a in enumerate(PLOT_FEATURES) for c in PLOT_FEATURES[i + 1:]]
    cells = df.select("cultivar", F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(c).alias("feature_b"),
                 F.when(F.col(a).isNotNull() & F.col(c).isNotNull(), b[a]).alias("bin_a"),
                 F.when(F.col(a).isNotNull() & F.col(c).isNotNull(), b[c]).alias("bin_b"))
        for a, c in pairs]))).filter(F.col("bin_a").isNotNull())
    return cells.groupBy("feature_a", "feature_b", "cultivar", "bin_a", "bin_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def wine_box_stats(spark, root):
    """Quartiles, whiskers and outlier counts per feature and cultivar."""
    long = profile.unpivot_numeric(samples(spark, root), WINE_FEATURES, ["cultivar"], "feature")
    return profile.box_stats(long, ["feature", "cultivar"])


def wine_classifier_comparison(spark, root):
    """Gaussian naive Bayes, a 100-tree forest and 3-neighbour voting on one hold-out, ranked."""
    train, test = split_mod(complete(samples(spark, root)))
    nb = gaussian_nb_predict(train, test)
    acc_nb = nb.select(F.avg((F.col("predicted") == F.col("actual")).cast("double"))).first()[0]
    _, acc_rf = _forest_accuracy(train, test, list(range(len(WINE_FEATURES))))
    n = holdout_neighbors(spark, root, 3)
    v = nn.vote(n, ["query_id", "actual"], k=3)
    acc_knn = v.select(F.avg((F.col("predicted") == F.col("actual")).cast("double"))).first()[0]
    accs = {"gaussian_nb": acc_nb, "knn": acc_knn, "random_forest": acc_rf}
    ranked = sorted(accs, key=lambda m: (-accs[m], m))
    rows = [(m, float(accs[m]), ranked.index(m) + 1) for m in accs]
    return spark.createDataFrame(rows, "model string, accuracy double, rank int")


# Reference SQL (DuckDB dialect).

_F = WINE_FEATURES
_COMPLETE = ("(SELECT sample_id, cultivar AS label, " + ", ".join(_F) +
             " FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _F) + ")")


def _dist_sql(metric: str) -> str:
    terms = [f"(q.{c} - t.{c}) * (q.{c} - t.{c})" if metric == "euclidean" else f"abs(q.{c} - t.{c})"
             for c in _F]
    s = " + ".join(terms)
    return f"sqrt({s})" if metric == "euclidean" else s


def _neighbors_sql(k: int, metric: str = "euclidean", folds: int | None = None) -> str:
    pair = ("q.sample_id % 5 = 0 AND t.sample_id % 5 <> 0" if folds is None
            else f"q.sample_id % {folds} <> t.sample_id % {folds}")
    return f"""
(SELECT * FROM (SELECT q.sample_id AS query_id, q.label AS actual, t.sample_id AS neighbor_id,
        t.label AS neighbor_label, {_dist_sql(metric)} AS distance,
        ROW_NUMBER() OVER (PARTITION BY q.sample_id ORDER BY {_dist_sql(metric)}, t.sample_id) AS rank
 FROM {_COMPLETE} q JOIN {_COMPLETE} t ON {pair}) WHERE rank <= {k})"""


def _vote_sql(neigh: str, k_expr: str, keys: str) -> str:
    return f"""
(SELECT {keys}, arg_min(neighbor_label, (-v, neighbor_label)) AS predicted FROM
  (SELECT {keys}, neighbor_label, COUNT(*) AS v FROM {neigh} WHERE rank <= {k_expr}
   GROUP BY ALL) GROUP BY ALL)"""


WINE_FEATURE_MATRIX_SQL = (f"SELECT sample_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in _F)}] "
                           f"AS features, label FROM {_COMPLETE}")

WINE_STANDARDIZE_SQL = (
    f"WITH c AS {_COMPLETE}, s AS (SELECT " +
    ", ".join(f"AVG({c}) AS m_{c}, CASE WHEN STDDEV_POP({c}) = 0 THEN 1 ELSE STDDEV_POP({c}) END AS s_{c}"
              for c in _F) + " FROM c WHERE sample_id % 5 <> 0) SELECT sample_id, [" +
    ", ".join(f"({c} - m_{c}) / s_{c}" for c in _F) + "] AS z FROM c, s")

WINE_KNN_NEIGHBORS_SQL = f"SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM {_neighbors_sql(5)}"

WINE_KNN_CLASSIFY_SQL = " UNION ALL ".join(
    f"SELECT query_id AS sample_id, '{m}' AS metric, actual, CAST(predicted AS INTEGER) AS predicted "
    f"FROM {_vote_sql(_neighbors_sql(5, m), '5', 'query_id, actual')}" for m in ("euclidean", "manhattan"))

WINE_KNN_SWEEP_SQL = f"""
WITH n AS {_neighbors_sql(29)}, ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(3, 30) r(k)),
nk AS (SELECT n.*, ks.k FROM n JOIN ks ON n.rank <= ks.k),
v AS {_vote_sql('nk', 'k', 'query_id, actual, k')}
SELECT k, AVG(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy FROM v GROUP BY k
"""

WINE_CROSS_VAL_SCORES_SQL = f"""
WITH v AS {_vote_sql(_neighbors_sql(9, folds=10), '9', 'query_id, actual')}
SELECT CAST(query_id % 10 AS INTEGER) AS fold, COUNT(*) AS rows,
       AVG(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy FROM v GROUP BY ALL
"""

WINE_KNN_GRID_SEARCH_SQL = f"""
WITH n AS {_neighbors_sql(30, folds=10)}, ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(3, 31) r(k)),
nk AS (SELECT n.*, ks.k FROM n JOIN ks ON n.rank <= ks.k),
v AS {_vote_sql('nk', 'k', 'query_id, actual, k')},
f AS (SELECT k, query_id % 10 AS fold, AVG(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS acc
      FROM v GROUP BY ALL),
m AS (SELECT k, AVG(acc) AS mean_accuracy FROM f GROUP BY k)
SELECT k, mean_accuracy, k = (SELECT arg_min(k, (-mean_accuracy, k)) FROM m) AS is_best FROM m
"""


def _bin_sql(value: str, lo: str, hi: str) -> str:
    """How many of the nine inner edges of ten equal bins ``value`` has reached."""
    return "(" + " + ".join(f"CAST({value} >= {lo} + {k} * (({hi} - {lo}) / 10) AS INTEGER)" for k in range(1, 10)) + ")"


WINE_PAIR_DENSITY_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b, cultivar,
       CASE WHEN r.hi_a = r.lo_a THEN 0 ELSE {_bin_sql(a, 'r.lo_a', 'r.hi_a')} END AS bin_a,
       CASE WHEN r.hi_b = r.lo_b THEN 0 ELSE {_bin_sql(b, 'r.lo_b', 'r.hi_b')} END AS bin_b,
       COUNT(*) AS n
FROM wine_samples, (SELECT MIN({a}) AS lo_a, MAX({a}) AS hi_a, MIN({b}) AS lo_b, MAX({b}) AS hi_b FROM wine_samples) r
WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"""
    for i, a in enumerate(PLOT_FEATURES) for b in PLOT_FEATURES[i + 1:])

WINE_CLASS_HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, r.cultivar, CAST(b.bin AS INTEGER) AS bin,
       r.lo + b.bin * (r.hi - r.lo) / 10 AS bin_start, r.lo + (b.bin + 1) * (r.hi - r.lo) / 10 AS bin_end,
       COALESCE(x.n, 0) AS n
FROM (SELECT cultivar, MIN({c}) AS lo, MAX({c}) AS hi FROM wine_samples WHERE {c} IS NOT NULL GROUP BY cultivar) r
CROSS JOIN range(0, 10) b(bin)
LEFT JOIN (SELECT w.cultivar, CASE WHEN r2.hi = r2.lo THEN 0
                  ELSE {_bin_sql('w.' + c, 'r2.lo', 'r2.hi')} END AS bin,
                  COUNT(*) AS n
           FROM wine_samples w JOIN (SELECT cultivar, MIN({c}) AS lo, MAX({c}) AS hi FROM wine_samples
                                     WHERE {c} IS NOT NULL GROUP BY cultivar) r2 USING (cultivar)
           WHERE w.{c} IS NOT NULL GROUP BY ALL) x ON x.cultivar = r.cultivar AND x.bin = b.bin""" for c in _F)

WINE_BOX_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, b.cultivar, b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker,
       COUNT(*) FILTER (WHERE w.{c} < b.lower_whisker OR w.{c} > b.upper_whisker) AS outliers
FROM (SELECT q.cultivar, q.q1, q.median, q.q3,
             MIN({c}) FILTER (WHERE {c} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             MAX({c}) FILTER (WHERE {c} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM (SELECT cultivar, QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.5) AS median,
                   QUANTILE_CONT({c}, 0.75) AS q3 FROM wine_samples WHERE {c} IS NOT NULL
            GROUP BY cultivar) q
      JOIN wine_samples w USING (cultivar) WHERE {c} IS NOT NULL
      GROUP BY q.cultivar, q.q1, q.median, q.q3) b
JOIN wine_samples w ON w.cultivar = b.cultivar AND w.{c} IS NOT NULL
GROUP BY ALL""" for c in _F)
