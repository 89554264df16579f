"""Census income workload: profile and clean the raw export, tabulate it, encode it and fit,
score, tune and save binary income classifiers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import power_feature, seeded_uniform
from tessera.operators import clean, models, profile, tabulate
from tessera.operators.metrics import binary_summary, classification_report
from tessera.session import source_path, spread, write_table
from tessera.sources.files import import_csv
from tessera.sources.tables import CENSUS, read_table

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
               "gender", "native_country"]
NUMERIC_RAW = ["age", "fnlwgt", "educational_num", "capital_gain", "capital_loss",
               "hours_per_week"]
MODEL_NUMERIC = ["age", "capital_gain", "educational_num", "capital_loss", "hours_per_week",
                 "age_squared"]
# Age bucket edges: [17, 30), [30, 50), [50, 70), [70, 90].
AGE_SPLITS = [17, 30, 50, 70, 90]
# A country with a single record in the export; it is removed before modelling.
RARE_COUNTRIES = ["Holand-Netherlands"]
# Group column and the measure averaged over it.
GROUP_MEANS = [("marital_status", "capital_gain"), ("occupation", "capital_gain"),
               ("income", "educational_num"), ("income", "hours_per_week")]
# Bytes of the export's files in one partition of the modelling rows. Tree ensembles keep about 1 KB a
# row in memory, some 60 times what the row takes in the files.
MODEL_PART_BYTES = 1 << 20
SPLIT_SEED = 42
TEST_SHARE = 0.2


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_records")


def census_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The census records of a CSV export at ``path``, read with their declared types. Malformed
    lines are set aside with their raw text."""
    return import_csv(spark, path, CENSUS, source_path(spark, path, "tables", "census_csv"))


def clean_census(raw: DataFrame) -> DataFrame:
    """'?' to null in every string column, rows missing any field but record_id and fnlwgt
    dropped, the rare country dropped, numeric columns as doubles, age bucket and age squared
    added. An age outside the bucket range fails the job."""
    df = clean.sentinel_to_null(raw, "?")
    required = [c for c in df.columns if c not in ("record_id", "fnlwgt")]
    df = clean.drop_missing(df, required)
    df = df.filter(~F.col("native_country").isin(*RARE_COUNTRIES))
    nums = ["age", "educational_num", "capital_gain", "capital_loss", "hours_per_week"]
    df = df.select(
        "record_id", *[F.col(c).cast("double").alias(c) if c in nums else F.col(c)
                       for c in ["age", "workclass", "education", "educational_num",
                                 "marital_status", "occupation", "relationship", "race",
                                 "gender", "capital_gain", "capital_loss", "hours_per_week",
                                 "native_country", "income"]])
    return df.withColumns({"age_bucket": clean.bucketize("age", AGE_SPLITS),
                           "age_squared": power_feature("age", 2)})


def census_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw export and write the modelling table to the shared folder."""
    out = clean_census(census(spark, root))
    return write_table(out, source_path(spark, root, "tables", "census_clean"))


def census_clean_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The modelling table, straight from a CSV export."""
    return write_table(clean_census(census_from_csv(spark, path)), source_path(spark, path, "tables", "census_clean"))


def census_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row, non-null, null, '?' and distinct counts of every raw column, in one scan."""
    return profile.column_profile(census(spark, root), sentinel="?")


def census_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, max and interpolated quartiles of the numeric columns."""
    return profile.describe_numeric(census(spark, root), NUMERIC_RAW)


def census_approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of the numeric columns from one-pass sketches (rank error at most 0.01% of n)."""
    return profile.approx_quantiles(census(spark, root), NUMERIC_RAW,
                                    [i / 10 for i in range(1, 10)], accuracy=10000)


def census_income_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of all rows per (gender, income), half-up to 2 decimals, largest first."""
    df = census(spark, root)
    return tabulate.group_share(df, ["gender", "income"], 2).orderBy(F.desc("n"))


def census_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean capital gain by marital status and by occupation, and mean education and working hours
    by income class. Null is a group of its own. One scan serves all four."""
    rows = F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).alias("group_value"), F.lit(m).alias("measure"),
                              F.col(m).cast("double").alias("x")) for g, m in GROUP_MEANS])
    return (census(spark, root).select(F.inline(rows)).groupBy("group_column", "group_value", "measure")
            .agg(F.count("x").alias("n"), F.avg("x").alias("mean")))


def census_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the six numeric columns."""
    return profile.correlation_matrix(census(spark, root), NUMERIC_RAW)


def census_crosstab_margins(spark: SparkSession, root: str) -> DataFrame:
    """Education by income counts with zero fill and all margins."""
    return tabulate.crosstab_margins(census(spark, root), "education", "income")


def census_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent native countries and their share of all rows."""
    return tabulate.top_categories(census(spark, root), "native_country", 10, 2)


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n, index): index orders each column's values by n descending, ties
    by value ascending, as frequency-ordered string indexing does."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).alias("value")) for c in cols])))
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def census_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered index of every category value of the clean table."""
    return category_index(clean_census(census(spark, root)), CATEGORICAL + ["income"])


def census_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One-hot blocks (last level dropped) followed by the numeric columns, per clean row."""
    df = clean_census(census(spark, root))
    stages = models.encoding_stages(CATEGORICAL, MODEL_NUMERIC, invalid="error") + [
        StringIndexer(inputCol="income", outputCol="label", stringOrderType="frequencyDesc")]
    fitted = Pipeline(stages=stages).fit(df)
    return fitted.transform(df).select(
        "record_id", vector_to_array("features").alias("features"),
        F.col("label").cast("double").alias("label"))


def with_split(df: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
               key: str = "record_id") -> DataFrame:
    """An independent seeded draw per key: 'test' with probability ``test_share``."""
    return df.withColumn("split", F.when(seeded_uniform(seed, key) < test_share, "test")
                         .otherwise("train"))


def census_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the clean rows, repeatable across runs and partitionings."""
    return with_split(clean_census(census(spark, root))).select("record_id", "split")


def modelling_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with the binary label (1.0 for '>50K') and the train/test split."""
    df = clean_census(spread(census(spark, root), "record_id", MODEL_PART_BYTES)).withColumn(
        "label", (F.col("income") == ">50K").cast("double"))
    return with_split(df)


def fit_and_score(spark: SparkSession, root: str, model_name: str) -> DataFrame:
    """Fit one classifier on the training rows (encoders fitted on train only), save the fitted
    pipeline, reload it and score every hold-out row with a level seen in training."""
    df = modelling_frame(spark, root).checkpoint()
    train, test = df.filter("split = 'train'"), df.filter("split = 'test'")
    pipe = Pipeline(stages=models.encoding_stages(CATEGORICAL, MODEL_NUMERIC) +
                    [models.binary_estimator(model_name)])
    fitted = models.fit_save_reload(pipe, train, source_path(spark, root, "models", "census",
                                                             model_name))
    return models.binary_scores(fitted.transform(test), "record_id")


def census_logistic_regression(spark, root):
    """Binary logistic regression, 10 iterations, scored on the hold-out."""
    return fit_and_score(spark, root, "logistic_regression")


def census_naive_bayes(spark, root):
    """Multinomial naive Bayes (smoothing 1.0), scored on the hold-out."""
    return fit_and_score(spark, root, "naive_bayes")


def census_decision_tree(spark, root):
    """One classification tree of depth at most 3, scored on the hold-out."""
    return fit_and_score(spark, root, "decision_tree")


def census_random_forest(spark, root):
    """Random forest of 100 trees of depth at most 6, scored on the hold-out."""
    return fit_and_score(spark, root, "random_forest")


def census_linear_svm(spark, root):
    """Linear SVM with hinge loss, 100 iterations; the score is the signed margin."""
    return fit_and_score(spark, root, "linear_svm")


def census_boosted_trees(spark, root):
    """Gradient-boosted trees, 10 iterations, scored on the hold-out."""
    return fit_and_score(spark, root, "boosted_trees")


def income_scores(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Hold-out scores of six classifiers fitted on one encoded training set, each saved and
    reloaded first. They are written as a table of ``job``, so no metric scores a row again."""
    df = modelling_frame(spark, root)
    train_raw, test_raw = df.filter("split = 'train'"), df.filter("split = 'test'")
    encoder = Pipeline(stages=models.encoding_stages(CATEGORICAL, MODEL_NUMERIC)).fit(train_raw)
    encoder.write().overwrite().save(source_path(spark, root, "models", "census", "encoder"))
    train = encoder.transform(train_raw).select("record_id", "features", "label").persist()
    test = encoder.transform(test_raw).select("record_id", "features", "label").persist()

    def fit_one(name):
        pipe = Pipeline(stages=[models.binary_estimator(name)])
        fitted = models.fit_save_reload(pipe, train, source_path(spark, root, "models", "census", name))
        return (models.binary_scores(fitted.transform(test), "record_id")
                .withColumn("model", F.lit(name)))

    # Independent fits run as concurrent Spark jobs, as CrossValidator's parallelism does.
    with ThreadPoolExecutor(max_workers=3) as pool:
        scored = list(pool.map(fit_one, models.BINARY_MODELS))
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    out = write_table(allp, source_path(spark, root, "tables", f"{job}_scores"))
    train.unpersist()
    test.unpersist()
    return out


def census_income_models(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end income job: fit, save, reload and score six classifiers; one metrics row per
    model, written as a table."""
    summary = binary_summary(income_scores(spark, root, "census_income_models"), ["model"]).select(
        "model", "test_rows", "accuracy", "weighted_f1", "roc_auc", "hard_label_auc")
    return write_table(summary, source_path(spark, root, "tables", "census_income_metrics"))


def income_report(scores: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and f1 per model and class, with both averages, for
    (``model``, ``label``, ``prediction``) rows."""
    used = scores.select("model", F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted"))
    counts = used.groupBy("model", F.col("actual").cast("string").alias("class")).agg(
        *[F.count_if(F.col("predicted") == c).alias(f"predicted_{c}") for c in (0, 1)])
    return (classification_report(used, ["model"]).join(counts, ["model", "class"], "left")
            .select("model", "class", "predicted_0", "predicted_1", "precision", "recall", "f1", "support"))


def census_income_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix and classification report of the six income classifiers on the hold-out."""
    return income_report(income_scores(spark, root, "census_income_report"))


def _logistic_grid():
    return [{"regParam": r, "elasticNetParam": e, "maxIter": m}
            for r in (0.1, 0.5, 2.0) for e in (0.0, 0.5, 1.0) for m in (1, 5, 10)]


def _bayes_grid():
    return [{"smoothing": 0.3 + i * 9.7 / 9} for i in range(10)]


def census_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Grid search with k-fold ROC AUC for logistic regression (3 folds) and naive Bayes
    (5 folds) on the training rows; the best of each is refitted on all of them and saved."""
    df = modelling_frame(spark, root).filter("split = 'train'")
    encoder = Pipeline(stages=models.encoding_stages(CATEGORICAL, MODEL_NUMERIC)).fit(df)
    feats = encoder.transform(df).select("record_id", "features", "label")
    h = F.xxhash64(F.lit(SPLIT_SEED + 1), F.col("record_id"))
    feats = feats.withColumns({"fold3": F.pmod(h, F.lit(3)).cast("int"),
                               "fold5": F.pmod(h, F.lit(5)).cast("int")}).persist()
    rows = []
    for name, grid, fold, k in (("logistic_regression", _logistic_grid(), "fold3", 3),
                                ("naive_bayes", _bayes_grid(), "fold5", 5)):
        metrics, best = models.grid_search(feats, models.binary_estimator(name), grid, fold, k)
        best.write().overwrite().save(source_path(spark, root, "models", "census_tuned", name))
        top = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        for i, (cand, m) in enumerate(zip(grid, metrics)):
            rows.append((name, cand.get("regParam"), cand.get("elasticNetParam"),
                         cand.get("maxIter"), cand.get("smoothing"), float(m), i == top))
    feats.unpersist()
    return spark.createDataFrame(
        rows, "model string, reg_param double, elastic_net double, max_iter int, "
              "smoothing double, mean_auc double, is_best boolean")


# Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

_CENSUS_TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
                "gender", "native_country", "income"]
_CENSUS_ALL = ["record_id", "age", "workclass", "fnlwgt", "education", "educational_num",
               "marital_status", "occupation", "relationship", "race", "gender", "capital_gain",
               "capital_loss", "hours_per_week", "native_country", "income"]

CENSUS_CLEAN_SQL = """
WITH s AS (
  SELECT record_id, age, educational_num, capital_gain, capital_loss, hours_per_week,
         NULLIF(workclass, '?') AS workclass, NULLIF(education, '?') AS education,
         NULLIF(marital_status, '?') AS marital_status, NULLIF(occupation, '?') AS occupation,
         NULLIF(relationship, '?') AS relationship, NULLIF(race, '?') AS race,
         NULLIF(gender, '?') AS gender, NULLIF(native_country, '?') AS native_country,
         NULLIF(income, '?') AS income
  FROM census_records)
SELECT record_id, CAST(age AS DOUBLE) AS age, workclass, education,
       CAST(educational_num AS DOUBLE) AS educational_num, marital_status, occupation,
       relationship, race, gender, CAST(capital_gain AS DOUBLE) AS capital_gain,
       CAST(capital_loss AS DOUBLE) AS capital_loss, CAST(hours_per_week AS DOUBLE) AS hours_per_week,
       native_country, income,
       CASE WHEN age < 30 THEN 0 WHEN age < 50 THEN 1 WHEN age < 70 THEN 2 ELSE 3 END AS age_bucket,
       CAST(age AS DOUBLE) * age AS age_squared
FROM s
WHERE age IS NOT NULL AND workclass IS NOT NULL AND education IS NOT NULL
  AND educational_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
  AND relationship IS NOT NULL AND race IS NOT NULL AND gender IS NOT NULL
  AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
  AND native_country IS NOT NULL AND income IS NOT NULL
  AND native_country <> 'Holand-Netherlands'
"""

CENSUS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       '{t}' AS data_type,
       COUNT(*) AS rows, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls,
       {"COUNT(*) FILTER (WHERE " + c + " = '?')" if t == "string" else "0"} AS sentinels,
       COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM census_records"""
    for c, t in zip(_CENSUS_ALL, ["bigint", "int", "string", "bigint", "string", "int", "string",
                                  "string", "string", "string", "string", "int", "int", "int",
                                  "string", "string"]))

CENSUS_NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean,
       STDDEV_SAMP({c}) AS std, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max,
       QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q3
FROM census_records""" for c in NUMERIC_RAW)

CENSUS_INCOME_SHARE_SQL = """
SELECT gender, income, COUNT(*) AS n,
       ((20000 * COUNT(*) + t.total) // (2 * t.total)) / 100.0 AS percent
FROM census_records, (SELECT COUNT(*) AS total FROM census_records) t
GROUP BY gender, income, t.total
"""

CENSUS_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN VAR_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND VAR_POP(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS corr
FROM census_records""" for a in NUMERIC_RAW for b in NUMERIC_RAW)

CENSUS_CROSSTAB_MARGINS_SQL = """
WITH u AS (SELECT education, income FROM census_records
           WHERE education IS NOT NULL AND income IS NOT NULL),
e AS (SELECT DISTINCT education FROM u), i AS (SELECT DISTINCT income FROM u),
c AS (SELECT education, income, COUNT(*) AS n FROM u GROUP BY ALL)
SELECT e.education, i.income, COALESCE(c.n, 0) AS n
FROM e CROSS JOIN i LEFT JOIN c ON c.education = e.education AND c.income = i.income
UNION ALL SELECT education, 'total', COUNT(*) FROM u GROUP BY education
UNION ALL SELECT 'total', income, COUNT(*) FROM u GROUP BY income
UNION ALL SELECT 'total', 'total', COUNT(*) FROM u
"""

CENSUS_TOP_COUNTRIES_SQL = """
WITH c AS (SELECT native_country, COUNT(*) AS n FROM census_records
           WHERE native_country IS NOT NULL GROUP BY native_country),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, native_country) AS INTEGER) AS rank,
             native_country, n FROM c)
SELECT rank, native_country, n, ((20000 * n + t.total) // (2 * t.total)) / 100.0 AS percent
FROM r, (SELECT COUNT(*) AS total FROM census_records) t WHERE rank <= 10
"""

CENSUS_CATEGORY_INDEX_SQL = f"""
WITH clean AS ({CENSUS_CLEAN_SQL}),
long AS (UNPIVOT clean ON {", ".join(_CENSUS_TEXT)} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER)
         AS index
FROM c
"""

CENSUS_GROUP_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{g}' AS group_column, {g} AS group_value, '{m}' AS measure, COUNT({m}) AS n, AVG({m}) AS mean "
    f"FROM census_records GROUP BY {g}" for g, m in GROUP_MEANS)
