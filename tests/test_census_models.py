import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import metrics, models
from tessera.plans import census
from tessera.session import source_path


def _majority(df):
    n = df.count()
    pos = df.filter("label = 1").count()
    return max(pos, n - pos) / n


@pytest.mark.parametrize("name,auc_bar", [("logistic_regression", 0.8), ("decision_tree", 0.75),
                                          ("random_forest", 0.8), ("linear_svm", 0.8),
                                          ("boosted_trees", 0.8)])
def test_model_beats_majority_and_reloads(spark, medium, name, auc_bar):
    scored = census.fit_and_score(spark, medium, name)
    test = census.modelling_frame(spark, medium).filter("split = 'test'")
    assert scored.count() == scored.select("record_id").distinct().count()
    assert scored.join(test.select("record_id"), "record_id", "left_anti").count() == 0
    acc = scored.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _majority(scored) + 0.02
    auc = metrics.roc_auc(scored.select(F.lit(name).alias("m"), F.col("label").alias("actual"),
                                        "score"), ["m"]).first().roc_auc
    assert auc >= auc_bar
    reloaded = PipelineModel.load(source_path(spark, medium, "models", "census", name))
    again = models.binary_scores(reloaded.transform(test), "record_id")
    assert again.exceptAll(scored).count() == 0


def test_naive_bayes_scores_every_test_row(spark, medium):
    scored = census.census_naive_bayes(spark, medium)
    assert scored.count() == scored.select("record_id").distinct().count() > 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_income_models_table(spark, medium):
    out = census.census_income_models(spark, medium).collect()
    assert {r.model for r in out} == set(models.BINARY_MODELS)
    test = census.modelling_frame(spark, medium).filter("split = 'test'")
    for r in out:
        for v in (r.accuracy, r.weighted_f1, r.roc_auc, r.hard_label_auc):
            assert 0 <= v <= 1
        # Multinomial naive Bayes is no match for these features; the others must learn.
        if r.model != "naive_bayes":
            assert r.accuracy >= _majority(test) + 0.02
            assert r.roc_auc >= 0.75


def test_income_report_follows_from_its_counts(spark):
    rows = [("m", 0, 0)] * 5 + [("m", 0, 1)] + [("m", 1, 1)] * 2 + [("m", 1, 0)] * 2
    out = {r["class"]: r for r in census.income_report(spark.createDataFrame(rows, "model string, label int, prediction int")).collect()}
    assert (out["0"].predicted_0, out["0"].predicted_1, out["0"].support) == (5, 1, 6)
    assert (out["1"].predicted_0, out["1"].predicted_1, out["1"].support) == (2, 2, 4)
    assert out["1"].precision == pytest.approx(2 / 3) and out["1"].recall == 0.5
    assert out["macro avg"].recall == pytest.approx((5 / 6 + 1 / 2) / 2)
    assert out["weighted avg"].predicted_0 is None and out["weighted avg"].support == 10


def test_tuning_grid(spark, small):
    out = census.census_model_tuning(spark, small).collect()
    assert len(out) == 37
    for m in ("logistic_regression", "naive_bayes"):
        assert sum(r.is_best for r in out if r.model == m) == 1
    lr = [r for r in out if r.model == "logistic_regression"]
    assert {(r.reg_param, r.elastic_net, r.max_iter) for r in lr} == {
        (a, b, c) for a in (0.1, 0.5, 2.0) for b in (0.0, 0.5, 1.0) for c in (1, 5, 10)}
    nb = sorted(r.smoothing for r in out if r.model == "naive_bayes")
    assert [round(x, 6) for x in nb] == [round(0.3 + i * 9.7 / 9, 6) for i in range(10)]
