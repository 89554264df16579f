import pytest
from pyspark.sql import functions as F

from tessera.plans import survey
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL_CASES = [
    ("survey_multi_select_repair", survey.SURVEY_MULTI_SELECT_REPAIR_SQL),
    ("survey_multi_response_frequency", survey.SURVEY_MULTI_RESPONSE_FREQUENCY_SQL),
    ("survey_split_multi_answer", survey.SURVEY_SPLIT_MULTI_ANSWER_SQL),
    ("survey_likert_table", survey.SURVEY_LIKERT_TABLE_SQL),
    ("survey_likert_diverging", survey.SURVEY_LIKERT_DIVERGING_SQL),
    ("survey_top_box", survey.SURVEY_TOP_BOX_SQL),
    ("survey_cohort_crosstab", survey.SURVEY_COHORT_CROSSTAB_SQL),
    ("survey_banner_table", survey.SURVEY_BANNER_TABLE_SQL),
    ("survey_banner_rollup", survey.SURVEY_BANNER_ROLLUP_SQL),
    ("survey_knowledge_profile", survey.SURVEY_KNOWLEDGE_PROFILE_SQL),
    ("survey_benchmark_comparison", survey.SURVEY_BENCHMARK_COMPARISON_SQL),
    ("survey_crosstab_share", survey.SURVEY_CROSSTAB_SHARE_SQL),
    ("survey_category_levels", survey.SURVEY_CATEGORY_LEVELS_SQL),
    ("survey_distinct_counts", survey.SURVEY_DISTINCT_COUNTS_SQL),
    ("survey_report_tables", survey.SURVEY_REPORT_TABLES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(survey, name)(spark, root), duck(root), sql)


def test_repair_rules(spark):
    # Made-up export rows: one ticks "all", one ticks nothing, one is repeated.
    cols = ["urn"] + [f"q7_{k}" for k in range(18)]
    allrow = ["a"] + [0] * 17 + [1]
    empty = ["b"] + [0] * 18
    some = ["c", 1] + [0] * 17
    df = spark.createDataFrame([allrow, empty, some, some], cols)
    rep = {r.urn: r for r in survey.repair_multi_select(df).collect()}
    assert len(rep) == 3
    assert all(rep["a"][f"q7_{i}"] == 1 for i in range(1, 17)) and rep["a"].q7_17 == 0
    assert rep["b"].q7_17 == 1 and rep["c"].q7_17 == 0 and rep["c"].q7_1 == 1


def test_likert_percents_sum_to_100(spark, small):
    t = survey.survey_likert_table(spark, small)
    sums = t.groupBy("item").agg(F.sum("percent").alias("s")).collect()
    assert all(abs(r.s - 100) < 0.05 for r in sums)
    d = survey.survey_likert_diverging(spark, small)
    span = d.groupBy("item").agg((F.max("bar_end") - F.min("bar_start")).alias("w")).collect()
    assert all(abs(r.w - 100) < 1e-6 for r in span)


def test_cohort_percent_sums(spark, small):
    ct = survey.survey_cohort_crosstab(spark, small)
    for r in ct.groupBy("edu_cohort").agg(F.sum("percent").alias("s")).collect():
        assert abs(r.s - 100) < 1e-9
