"""Evaluation of stored model predictions: confusion matrices, per-class reports, accuracy,
ROC and PR curves, areas, log loss, fold summaries, misclassified rows and a leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import decode_labels
from tessera.operators import metrics as m
from tessera.sources.tables import read_table

BINARY_MODELS = ["cnn_scratch", "deeper_cnn", "resnet_finetune", "linear_svm"]
# Class names of the binary pet models, by class index.
PET_NAMES = ["cat", "dog"]
# Garment class names, by label 0..9.
GARMENT_NAMES = ["T-shirt/top", "Trouser", "Pullover", "Dress", "Coat", "Sandal", "Shirt",
                 "Sneaker", "Bag", "Ankle boot"]
BY = ["model_name"]


def predictions(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Stored predictions with identical repeated rows collapsed (one row per model and item).
    Repeats are exact copies, so a row filter ``where`` is applied first, in the scan."""
    df = read_table(spark, root, "model_predictions")
    if where is not None:
        df = df.filter(where)
    return df.dropDuplicates(["model_name", "item_id"])


def binary_predictions(spark, root) -> DataFrame:
    return predictions(spark, root, F.col("model_name").isin(*BINARY_MODELS))


def prediction_confusion_matrix(spark, root):
    """Zero-filled confusion matrix per model."""
    return m.confusion_matrix(predictions(spark, root), BY)


def prediction_accuracy(spark, root):
    """Accuracy per model over rows with a prediction."""
    return m.accuracy(predictions(spark, root), BY)


def prediction_classification_report(spark, root):
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    return m.classification_report(predictions(spark, root), BY)


def prediction_hard_label_auc(spark, root):
    """ROC area of hard predictions of the binary models."""
    return m.hard_label_auc(binary_predictions(spark, root), BY)


def prediction_misclassified(spark, root):
    """The first nine wrong rows per model by item id, with class names."""
    wrong = m.first_wrong(predictions(spark, root), BY, "item_id", 9)
    binary = F.col("model_name").isin(*BINARY_MODELS)

    def name(c):
        return F.when(binary, decode_labels(c, PET_NAMES)).otherwise(
            decode_labels(c, GARMENT_NAMES))

    return wrong.select("model_name", "position", "item_id",
                        name(F.col("actual")).alias("actual_name"),
                        name(F.col("predicted")).alias("predicted_name"))


def prediction_pooled_confusion(spark, root):
    """Per model, the fold confusion matrices added up, with tp, fp, fn, precision, recall."""
    folds = predictions(spark, root, F.col("fold").isNotNull())
    cm = m.confusion_matrix(folds, BY)
    return m.per_class(cm, BY).select("model_name", F.col("cls").alias("class"), "tp", "fp",
                                      "fn", "precision", "recall")


def prediction_leaderboard(spark, root):
    """Models ranked by accuracy (ties by name), with macro F1."""
    df = predictions(spark, root)
    acc = m.accuracy(df, BY)
    f1 = m.classification_report(df, BY).filter(F.col("class") == "macro avg").select(
        "model_name", F.col("f1").alias("macro_f1"))
    board = acc.join(f1, "model_name")
    # One row per model: ranking the board is a sort of a handful of rows.
    ranked = board.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("accuracy")).alias("neg"), F.col("model_name").alias("name"),
        F.col("accuracy").alias("accuracy"), F.col("macro_f1").alias("macro_f1")))).alias("a"))
    return ranked.select(F.posexplode("a").alias("i", "s")).select(
        F.col("s.name").alias("model_name"), F.col("s.accuracy").alias("accuracy"),
        F.col("s.macro_f1").alias("macro_f1"), (F.col("i") + 1).cast("int").alias("rank"))


def prediction_side_by_side(spark, root):
    """The binary models' predicted classes side by side, one row per item."""
    df = binary_predictions(spark, root)
    wide = df.groupBy("item_id").pivot("model_name", BINARY_MODELS).agg(F.max("predicted"))
    actual = df.groupBy("item_id").agg(F.max("actual").alias("actual"))
    return actual.join(wide, "item_id").select("item_id", "actual", *BINARY_MODELS)


def _scored(spark, root):
    return binary_predictions(spark, root).filter(F.col("score").isNotNull())


def prediction_roc_curve(spark, root):
    """ROC points at every distinct score of each binary model."""
    return m.roc_curve(_scored(spark, root), BY)


def prediction_roc_auc(spark, root):
    """Exact ROC area of each binary model."""
    return m.roc_auc(_scored(spark, root), BY)


def prediction_approx_roc_auc(spark, root):
    """ROC area from bounded per-model score summaries (no sort of the scores)."""
    return m.approx_roc_auc(_scored(spark, root), BY)


def prediction_pr_curve(spark, root):
    """Precision and recall at every distinct score of each binary model."""
    return m.pr_curve(_scored(spark, root), BY)


def prediction_log_loss(spark, root):
    """Mean clipped cross-entropy of each model's class probabilities."""
    return m.log_loss(predictions(spark, root), BY)


def prediction_fold_summary(spark, root):
    """Mean and population std of each cross-validated model's fold accuracies."""
    folds = predictions(spark, root, F.col("fold").isNotNull())
    per_fold = m.accuracy(folds, BY + ["fold"])
    return m.fold_summary(per_fold, BY)


# Reference SQL (DuckDB dialect).

_P = "(SELECT DISTINCT * FROM model_predictions)"
_BIN = "('cnn_scratch', 'deeper_cnn', 'resnet_finetune', 'linear_svm')"

_CM = f"""
WITH p AS (SELECT * FROM {_P} WHERE predicted IS NOT NULL),
cls AS (SELECT DISTINCT model_name, actual AS c FROM p UNION SELECT DISTINCT model_name, predicted FROM p),
c AS (SELECT model_name, actual, predicted, COUNT(*) AS n FROM p GROUP BY ALL)
SELECT a.model_name, a.c AS actual, b.c AS predicted, COALESCE(c.n, 0) AS n
FROM cls a JOIN cls b USING (model_name)
LEFT JOIN c ON c.model_name = a.model_name AND c.actual = a.c AND c.predicted = b.c
"""
PREDICTION_CONFUSION_MATRIX_SQL = _CM

PREDICTION_ACCURACY_SQL = f"""
SELECT model_name, COUNT(*) AS rows, AVG(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_P} WHERE predicted IS NOT NULL GROUP BY model_name
"""

_PER_CLASS = f"""
WITH cm AS ({_CM}),
k AS (SELECT model_name, actual AS cls,
        SUM(CASE WHEN actual = predicted THEN n ELSE 0 END) AS tp, SUM(n) AS support
      FROM cm GROUP BY ALL),
q AS (SELECT model_name, predicted AS cls, SUM(n) AS called FROM cm GROUP BY ALL),
j AS (SELECT k.model_name, k.cls, k.tp, k.support, q.called FROM k JOIN q USING (model_name, cls))
SELECT model_name, cls, tp, called - tp AS fp, support - tp AS fn, support,
  CASE WHEN called = 0 THEN 0.0 ELSE tp * 1.0 / called END AS precision,
  CASE WHEN support = 0 THEN 0.0 ELSE tp * 1.0 / support END AS recall
FROM j
"""

_REPORT = f"""
WITH pc AS ({_PER_CLASS}),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pc)
SELECT model_name, CAST(cls AS VARCHAR) AS class, precision, recall, f1, support FROM f
UNION ALL
SELECT model_name, 'macro avg', AVG(precision), AVG(recall), AVG(f1), SUM(support) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', SUM(precision * support) / SUM(support),
       SUM(recall * support) / SUM(support), SUM(f1 * support) / SUM(support), SUM(support)
FROM f GROUP BY model_name
"""
PREDICTION_CLASSIFICATION_REPORT_SQL = _REPORT

PREDICTION_HARD_LABEL_AUC_SQL = f"""
WITH p AS (SELECT * FROM {_P} WHERE predicted IS NOT NULL AND model_name IN {_BIN}),
r AS (SELECT model_name,
        COUNT(*) FILTER (WHERE actual = 1 AND predicted = 1) * 1.0 / COUNT(*) FILTER (WHERE actual = 1) AS tpr,
        COUNT(*) FILTER (WHERE actual = 0 AND predicted = 0) * 1.0 / COUNT(*) FILTER (WHERE actual = 0) AS tnr
      FROM p GROUP BY model_name)
SELECT model_name, tpr, tnr, (tpr + tnr) / 2 AS hard_label_auc FROM r
"""

_NAME = ("CASE WHEN model_name IN " + _BIN + " THEN list_extract(['cat', 'dog'], {c} + 1) "
         "ELSE list_extract(['T-shirt/top', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', "
         "'Shirt', 'Sneaker', 'Bag', 'Ankle boot'], {c} + 1) END")
PREDICTION_MISCLASSIFIED_SQL = f"""
WITH w AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY item_id) AS INTEGER) AS position
           FROM {_P} WHERE predicted IS NOT NULL AND predicted <> actual)
SELECT model_name, position, item_id, {_NAME.format(c="actual")} AS actual_name,
       {_NAME.format(c="predicted")} AS predicted_name
FROM w WHERE position <= 9
"""

PREDICTION_POOLED_CONFUSION_SQL = _PER_CLASS.replace(
    f"FROM {_P} WHERE predicted IS NOT NULL", f"FROM {_P} WHERE predicted IS NOT NULL AND fold IS NOT NULL"
).replace("SELECT model_name, cls, tp, called - tp AS fp, support - tp AS fn, support,",
          "SELECT model_name, cls AS class, tp, called - tp AS fp, support - tp AS fn,")

PREDICTION_LEADERBOARD_SQL = f"""
WITH a AS ({PREDICTION_ACCURACY_SQL}),
r AS ({_REPORT}),
f AS (SELECT model_name, f1 AS macro_f1 FROM r WHERE class = 'macro avg')
SELECT model_name, accuracy, macro_f1,
       CAST(ROW_NUMBER() OVER (ORDER BY accuracy DESC, model_name) AS INTEGER) AS rank
FROM a JOIN f USING (model_name)
"""

PREDICTION_SIDE_BY_SIDE_SQL = f"""
SELECT item_id, MAX(actual) AS actual,
  MAX(predicted) FILTER (WHERE model_name = 'cnn_scratch') AS cnn_scratch,
  MAX(predicted) FILTER (WHERE model_name = 'deeper_cnn') AS deeper_cnn,
  MAX(predicted) FILTER (WHERE model_name = 'resnet_finetune') AS resnet_finetune,
  MAX(predicted) FILTER (WHERE model_name = 'linear_svm') AS linear_svm
FROM {_P} WHERE model_name IN {_BIN} GROUP BY item_id
"""

_GROUPS = f"""
WITH s AS (SELECT * FROM {_P} WHERE model_name IN {_BIN} AND score IS NOT NULL),
g AS (SELECT model_name, score, COUNT(*) FILTER (WHERE actual = 1) AS pos,
             COUNT(*) FILTER (WHERE actual <> 1) AS neg FROM s GROUP BY ALL),
c AS (SELECT *, SUM(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
                SUM(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
                SUM(pos) OVER (PARTITION BY model_name) AS P,
                SUM(neg) OVER (PARTITION BY model_name) AS N FROM g)
"""

PREDICTION_ROC_CURVE_SQL = _GROUPS + """
SELECT model_name, score AS threshold, fp * 1.0 / N AS fpr, tp * 1.0 / P AS tpr FROM c
UNION ALL SELECT DISTINCT model_name, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c
"""

PREDICTION_PR_CURVE_SQL = _GROUPS + """
SELECT model_name, score AS threshold, tp * 1.0 / (tp + fp) AS precision, tp * 1.0 / P AS recall FROM c
"""

PREDICTION_ROC_AUC_SQL = _GROUPS + """
SELECT model_name, SUM(neg * ((tp - pos) + pos / 2.0)) / (MAX(P) * MAX(N)) AS roc_auc
FROM c GROUP BY model_name
"""

PREDICTION_LOG_LOSS_SQL = f"""
SELECT model_name, COUNT(*) AS rows,
       AVG(-ln(LEAST(GREATEST(CAST(probabilities[actual + 1] AS DOUBLE), 1e-7), 1 - 1e-7))) AS log_loss
FROM {_P} WHERE probabilities IS NOT NULL GROUP BY model_name
"""

PREDICTION_FOLD_SUMMARY_SQL = f"""
WITH f AS (SELECT model_name, fold, AVG(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS acc
           FROM {_P} WHERE predicted IS NOT NULL AND fold IS NOT NULL GROUP BY ALL)
SELECT model_name, CAST(COUNT(*) AS INTEGER) AS folds, AVG(acc) AS mean_accuracy,
       STDDEV_POP(acc) AS std_accuracy FROM f GROUP BY model_name
"""
