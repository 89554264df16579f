import math

import pytest

from tessera.plans import predictions as pr
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL_CASES = [(n, getattr(pr, n.upper() + "_SQL")) for n in [
    "prediction_confusion_matrix", "prediction_accuracy", "prediction_classification_report",
    "prediction_hard_label_auc", "prediction_misclassified", "prediction_pooled_confusion",
    "prediction_leaderboard", "prediction_side_by_side", "prediction_roc_curve",
    "prediction_roc_auc", "prediction_pr_curve", "prediction_log_loss",
    "prediction_fold_summary"]]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(pr, name)(spark, root), duck(root), sql)


def test_approx_auc_close_to_exact(spark, medium):
    exact = {r.model_name: r.roc_auc for r in pr.prediction_roc_auc(spark, medium).collect()}
    approx = {r.model_name: r.roc_auc for r in pr.prediction_approx_roc_auc(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(exact[k] - approx[k]) <= 0.005


def test_known_report_figures(spark):
    from tessera.operators.metrics import classification_report
    # Counts: actual 0 with 2,330 right and 169 wrong, actual 1 with 2,241 right and 258 wrong.
    rows = ([(0, 0)] * 2330 + [(0, 1)] * 169 + [(1, 1)] * 2241 + [(1, 0)] * 258)
    df = spark.createDataFrame([("m", a, p) for a, p in rows], "model_name string, actual int, predicted int")
    rep = {r["class"]: r for r in classification_report(df, ["model_name"]).collect()}
    assert math.isclose(rep["0"].precision, 0.9003, abs_tol=5e-5)
    assert math.isclose(rep["0"].recall, 0.9324, abs_tol=5e-5)
    assert math.isclose(rep["0"].f1, 0.9161, abs_tol=5e-5)
    assert math.isclose(rep["1"].precision, 0.9299, abs_tol=5e-5)
    assert math.isclose(rep["1"].recall, 0.8968, abs_tol=5e-5)


def test_fold_summary_known(spark):
    from tessera.operators.metrics import fold_summary
    df = spark.createDataFrame([("m", v) for v in (92.71, 92.89, 93.04, 92.98, 93.35)],
                               "model_name string, accuracy double")
    r = fold_summary(df, ["model_name"]).first()
    assert r.folds == 5 and math.isclose(r.mean_accuracy, 92.994, abs_tol=1e-9)
    assert math.isclose(r.std_accuracy, 0.2100, abs_tol=1e-4)


def test_roc_auc_matches_mllib(spark, small):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    df = pr._scored(spark, small).filter(F.col("model_name") == "cnn_scratch")
    from tessera.operators.metrics import roc_auc
    ours = roc_auc(df, ["model_name"]).first().roc_auc
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(df.withColumn("label", F.col("actual").cast("double")))
    assert math.isclose(ours, theirs, abs_tol=1e-9)
