"""Evaluation of predictions tables, keyed by model (and fold) so one job scores many models.

Label metrics start from the confusion counts, a tiny (keys, actual, predicted, n) table, so
every later step is cheap. Curve metrics group rows by distinct score and take running totals
of positives and negatives in descending score order with the distributed prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_divide
from tessera.operators.joins import broadcast_if_small
from tessera.operators.ordering import ordered_position


def confusion_counts(df: DataFrame, by: list[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """(by..., actual, predicted, n) for rows with a non-null prediction, not zero-filled."""
    return (df.filter(F.col(predicted).isNotNull())
            .groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def confusion_matrix(df: DataFrame, by: list[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Zero-filled confusion matrix: the classes of each key are the distinct actual and
    predicted values of its rows."""
    cc = confusion_counts(df, by, actual, predicted)
    classes = (cc.select(*by, F.explode(F.array("actual", "predicted")).alias("c"))
               .groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("cls")))
    grid = (classes.select(*by, F.explode("cls").alias("actual"), "cls")
            .select(*by, "actual", F.explode("cls").alias("predicted")))
    return (grid.join(cc, by + ["actual", "predicted"], "left")
            .select(*by, "actual", "predicted",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def per_class(cm: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, fn, support, precision, recall and f1 per class of a zero-filled matrix; each
    ratio is 0 when its denominator is 0."""
    stats = cm.select(*by, F.explode(F.array(
        F.struct(F.col("actual").alias("cls"), F.col("n").alias("n"),
                 (F.col("actual") == F.col("predicted")).alias("diag"), F.lit("a").alias("side")),
        F.struct(F.col("predicted").alias("cls"), F.col("n").alias("n"),
                 (F.col("actual") == F.col("predicted")).alias("diag"), F.lit("p").alias("side"))
    )).alias("s")).select(*by, "s.*")
    agg = stats.groupBy(*by, "cls").agg(
        F.sum(F.when(F.col("diag") & (F.col("side") == "a"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("side") == "a", F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("side") == "p", F.col("n")).otherwise(0)).alias("called"))
    p = F.coalesce(safe_divide(F.col("tp"), F.col("called")), F.lit(0.0))
    r = F.coalesce(safe_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    return agg.select(
        *by, "cls", F.col("tp").cast("bigint").alias("tp"),
        (F.col("called") - F.col("tp")).cast("bigint").alias("fp"),
        (F.col("support") - F.col("tp")).cast("bigint").alias("fn"),
        F.col("support").cast("bigint").alias("support"), p.alias("precision"), r.alias("recall"),
        F.coalesce(safe_divide(2 * p * r, p + r), F.lit(0.0)).alias("f1"))


def classification_report(df: DataFrame, by: list[str], actual: str = "actual",
                          predicted: str = "predicted") -> DataFrame:
    """Per class precision, recall, f1 and support (class as text), plus 'macro avg' and
    'weighted avg' rows whose support is all rows."""
    pc = per_class(confusion_matrix(df, by, actual, predicted), by)
    classes = pc.select(*by, F.col("cls").cast("string").alias("class"), "precision", "recall",
                        "f1", "support")
    avgs = pc.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    macro = avgs.select(*by, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                        F.col("s").cast("bigint").alias("support"))
    weighted = avgs.select(*by, F.lit("weighted avg").alias("class"),
                           safe_divide("wp", "s").alias("precision"),
                           safe_divide("wr", "s").alias("recall"),
                           safe_divide("wf", "s").alias("f1"),
                           F.col("s").cast("bigint").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def accuracy(df: DataFrame, by: list[str], actual: str = "actual",
             predicted: str = "predicted") -> DataFrame:
    """(by..., rows, accuracy) over rows with a non-null prediction."""
    return (df.filter(F.col(predicted).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy")))


def hard_label_auc(df: DataFrame, by: list[str], actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """ROC area of 0/1 predictions: tpr, tnr and their mean."""
    used = df.filter(F.col(predicted).isNotNull())
    agg = used.groupBy(*by).agg(
        safe_divide(F.count_if((F.col(actual) == 1) & (F.col(predicted) == 1)),
                    F.count_if(F.col(actual) == 1)).alias("tpr"),
        safe_divide(F.count_if((F.col(actual) == 0) & (F.col(predicted) == 0)),
                    F.count_if(F.col(actual) == 0)).alias("tnr"))
    return agg.withColumn("hard_label_auc", (F.col("tpr") + F.col("tnr")) / 2)


def score_groups(df: DataFrame, by: list[str], actual: str = "actual",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with inclusive running totals from the
    highest score down: (by..., score, pos, neg, tp, fp)."""
    g = (df.filter(F.col(score).isNotNull())
         .groupBy(*by, F.col(score).cast("double").alias("score"))
         .agg(F.count_if(F.col(actual) == 1).alias("pos"),
              F.count_if(F.col(actual) != 1).alias("neg")))
    return ordered_position(g.withColumn("_desc", -F.col("score")), ["_desc"], by,
                            weight="pos", out="tp", sums={"fp": "neg"}).drop("_desc")


def _totals(groups: DataFrame, by: list[str]) -> DataFrame:
    return groups.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(df: DataFrame, by: list[str], actual: str = "actual",
              score: str = "score") -> DataFrame:
    """(by..., threshold, fpr, tpr) at every distinct score (called positive when score >= t),
    collinear points kept, plus the starting point (null threshold, 0, 0)."""
    g = score_groups(df, by, actual, score)
    t = _totals(g, by)
    pts = g.join(t, by).select(*by, F.col("score").alias("threshold"),
                               safe_divide("fp", "N").alias("fpr"),
                               safe_divide("tp", "P").alias("tpr"))
    start = t.select(*by, F.lit(None).cast("double").alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(df: DataFrame, by: list[str], actual: str = "actual",
             score: str = "score") -> DataFrame:
    """(by..., threshold, precision, recall) at every distinct score."""
    g = score_groups(df, by, actual, score)
    t = _totals(g, by)
    return g.join(t, by).select(*by, F.col("score").alias("threshold"),
                                safe_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
                                safe_divide("tp", "P").alias("recall"))


def roc_auc(df: DataFrame, by: list[str], actual: str = "actual",
            score: str = "score") -> DataFrame:
    """Exact ROC area: the trapezoids under the curve, i.e. the chance that a random positive
    outscores a random negative with ties counting one half."""
    g = score_groups(df, by, actual, score)
    above = g.select(*by, "neg", (F.col("tp") - F.col("pos")).alias("tp_above"), "pos")
    area = above.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("tp_above") + F.col("pos") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select(*by, safe_divide("_u", F.col("P") * F.col("N")).alias("roc_auc"))


def approx_roc_auc(df: DataFrame, by: list[str], actual: str = "actual", score: str = "score",
                   cuts: int = 500) -> DataFrame:
    """ROC area from a bounded summary, without sorting any key's scores.

    One sketch pass takes ``cuts`` quantiles of the positives' scores and as many of the
    negatives'. These are the bin edges, so between two edges lies at most about 1 / ``cuts`` of
    either class, however crowded or unbalanced the scores are. Pairs within a bin count one half,
    which keeps the area within about 1 / ``cuts`` of the exact one."""
    used = df.filter(F.col(score).isNotNull()).select(
        *by, F.col(score).cast("double").alias("_s"), (F.col(actual) == 1).alias("_pos"))
    shares = [i / cuts for i in range(cuts + 1)]
    none = F.array().cast("array<double>")
    edges = used.groupBy(*by).agg(*[
        F.coalesce(F.percentile_approx(F.when(side, F.col("_s")), shares, 20 * cuts), none).alias(name)
        for name, side in (("_p", F.col("_pos")), ("_n", ~F.col("_pos")))])
    edges = edges.select(*by, F.array_sort(F.array_union("_p", "_n")).alias("_edges"))
    # Binary search for the number of edges below the score, from the largest step down.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((2 * cuts + 2).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_edges", at + step - 1) < F.col("_s"), at + step).otherwise(at))
    binned = used.join(broadcast_if_small(edges), by).withColumn("_bin", below)
    g = binned.groupBy(*by, "_bin").agg(F.count_if("_pos").alias("pos"), F.count_if(~F.col("_pos")).alias("neg"))
    # A key has at most 2 * cuts + 3 bins, so its window is small.
    higher = Window.partitionBy(*by).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, 0)
    area = g.withColumn("_cum", F.sum("pos").over(higher)).groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("_cum") - F.col("pos") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select(*by, safe_divide("_u", F.col("P") * F.col("N")).alias("roc_auc"))


def log_loss(df: DataFrame, by: list[str], actual: str = "actual",
             probabilities: str = "probabilities", eps: float = 1e-7) -> DataFrame:
    """Mean of -ln p(true class), probabilities clipped to [eps, 1 - eps]."""
    p = F.get(F.col(probabilities), F.col(actual)).cast("double")
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return (df.filter(F.col(probabilities).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(-F.log(clipped)).alias("log_loss")))


def fold_summary(scores: DataFrame, by: list[str], value: str = "accuracy") -> DataFrame:
    """Number of folds, mean and population standard deviation of per-fold scores."""
    return scores.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                   F.avg(value).alias("mean_accuracy"),
                                   F.stddev_pop(value).alias("std_accuracy"))


def first_wrong(df: DataFrame, by: list[str], order: str, n: int = 9, actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    """The first ``n`` wrongly predicted rows of each key by ``order``, with their position.
    The literal limit lets Spark cut each partition to ``n`` rows per key before the shuffle."""
    wrong = df.filter(F.col(predicted).isNotNull() & (F.col(predicted) != F.col(actual)))
    w = Window.partitionBy(*by).orderBy(F.col(order))
    return wrong.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= n)


def binary_summary(scored: DataFrame, by: list[str]) -> DataFrame:
    """test_rows, accuracy, weighted_f1, roc_auc and hard_label_auc for (label, prediction,
    score) rows of binary models."""
    df = scored.select(*by, F.col("label").cast("int").alias("actual"),
                       F.col("prediction").cast("int").alias("predicted"), "score")
    acc = accuracy(df, by).withColumnRenamed("rows", "test_rows")
    rep = classification_report(df, by).filter(F.col("class") == "weighted avg").select(
        *by, F.col("f1").alias("weighted_f1"))
    auc = roc_auc(df, by)
    hard = hard_label_auc(df, by).select(*by, "hard_label_auc")
    return acc.join(rep, by).join(auc, by).join(hard, by)
