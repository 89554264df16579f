"""MLlib pipelines for tabular data: encoding, the six binary classifiers with their usual
settings, fit-save-reload, scoring, and grid search with cross-validation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
    RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encoding_stages(categorical: list[str], numeric: list[str], invalid: str = "skip",
                    features_col: str = "features") -> list:
    """Index each category by descending frequency (ties alphabetical), one-hot it with the last
    level dropped, then assemble the one-hot blocks followed by the numeric columns. With
    ``invalid="skip"`` rows holding a level unseen at fit time (or a null) are dropped."""
    idx = [f"_{c}_idx" for c in categorical]
    vec = [f"_{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid=invalid,
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=vec + numeric, outputCol=features_col, handleInvalid="error"),
    ]


def binary_estimator(name: str, **overrides):
    """The six census classifiers with their usual settings; ``overrides`` replaces any."""
    common = dict(featuresCol="features", labelCol="label")
    makers = {
        "logistic_regression": lambda: LogisticRegression(maxIter=10, **common),
        "naive_bayes": lambda: NaiveBayes(modelType="multinomial", smoothing=1.0, **common),
        "decision_tree": lambda: DecisionTreeClassifier(maxDepth=3, seed=7, **common),
        "random_forest": lambda: RandomForestClassifier(numTrees=100, maxDepth=6, seed=7,
                                                        **common),
        "linear_svm": lambda: LinearSVC(maxIter=100, **common),
        "boosted_trees": lambda: GBTClassifier(maxIter=10, seed=7, **common),
    }
    est = makers[name]()
    return est.setParams(**overrides) if overrides else est


BINARY_MODELS = ["logistic_regression", "naive_bayes", "decision_tree", "random_forest",
                 "linear_svm", "boosted_trees"]


def fit_save_reload(pipeline: Pipeline, train: DataFrame, path: str) -> PipelineModel:
    """Fit, save the *fitted* model (overwriting) and return it reloaded from storage."""
    model = pipeline.fit(train)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def binary_scores(predictions: DataFrame, id_col: str, label_col: str = "label") -> DataFrame:
    """(id, label, prediction, score): score is P(class 1) when the model gives probabilities,
    else the signed margin of class 1."""
    if "probability" in predictions.columns:
        score = vector_to_array("probability").getItem(1)
    else:
        score = vector_to_array("rawPrediction").getItem(1)
    return predictions.select(F.col(id_col), F.col(label_col).cast("double").alias("label"),
                              F.col("prediction").cast("double").alias("prediction"),
                              score.cast("double").alias("score"))


def grid_search(train: DataFrame, estimator, grid: list[dict], fold_col: str, num_folds: int,
                parallelism: int = 4, metric: str = "areaUnderROC"):
    """Mean k-fold score of every parameter set (in grid order) and the best set refitted on all
    training rows. Folds come from ``fold_col`` so they repeat from a seed. Parameters are bound
    to the estimator being tuned."""
    builder = ParamGridBuilder()
    maps = []
    for cand in grid:
        maps.append({estimator.getParam(k): v for k, v in cand.items()})
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName=metric)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps or builder.build(),
                        evaluator=evaluator, foldCol=fold_col, numFolds=num_folds,
                        parallelism=parallelism, seed=11)
    model = cv.fit(train)
    return model.avgMetrics, model.bestModel
