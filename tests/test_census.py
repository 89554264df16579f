import pytest
from pyspark.sql import functions as F

from tessera.plans import census
from tests.conftest import duck
from tests.oracle import assert_same

SQL_CASES = [
    ("census_clean", census.CENSUS_CLEAN_SQL),
    ("census_profile", census.CENSUS_PROFILE_SQL),
    ("census_numeric_summary", census.CENSUS_NUMERIC_SUMMARY_SQL),
    ("census_income_share", census.CENSUS_INCOME_SHARE_SQL),
    ("census_group_means", census.CENSUS_GROUP_MEANS_SQL),
    ("census_correlation", census.CENSUS_CORRELATION_SQL),
    ("census_crosstab_margins", census.CENSUS_CROSSTAB_MARGINS_SQL),
    ("census_top_countries", census.CENSUS_TOP_COUNTRIES_SQL),
    ("census_category_index", census.CENSUS_CATEGORY_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    assert_same(getattr(census, name)(spark, root), duck(root), sql)


def test_approx_quantiles_rank_error(spark, medium):
    got = census.census_approx_quantiles(spark, medium).collect()
    assert len(got) == 54
    con = duck(medium)
    for r in got:
        n, below, at_or_below = con.execute(
            f"SELECT COUNT({r.column_name}), COUNT(*) FILTER (WHERE {r.column_name} < ?), "
            f"COUNT(*) FILTER (WHERE {r.column_name} <= ?) FROM census_records",
            [r.value, r.value]).fetchone()
        assert below <= r.p * n + 0.001 * n and at_or_below >= r.p * n - 0.001 * n


def test_random_split_repeatable(spark, medium):
    a = census.census_random_split(spark, medium)
    b = census.census_random_split(spark, medium).repartition(7)
    assert a.count() == a.select("record_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / a.count()
    assert 0.17 < share < 0.23


def test_feature_vectors_shape(spark, small):
    fv = census.census_feature_vectors(spark, small)
    idx = census.census_category_index(spark, small)
    levels = {r.column_name: r.n for r in idx.groupBy("column_name").count()
              .withColumnRenamed("count", "n").collect()}
    width = sum(levels[c] - 1 for c in census.CATEGORICAL) + len(census.MODEL_NUMERIC)
    sizes = {r[0] for r in fv.select(F.size("features")).distinct().collect()}
    assert sizes == {width}


def test_age_out_of_range_fails(spark):
    # A made-up person whose age lies below the first bucket edge.
    rows = [(1, 12, "Private", 1, "HS-grad", 9, "Never-married", "Sales", "Own-child", "White",
             "Male", 0, 0, 20, "United-States", "<=50K")]
    from tessera.sources.tables import CENSUS
    df = spark.createDataFrame(rows, CENSUS)
    with pytest.raises(Exception):
        census.clean_census(df).collect()


def test_bucket_edges(spark):
    from tessera.operators.clean import bucketize
    df = spark.createDataFrame([(17,), (29,), (30,), (70,), (90,)], "age int")
    got = [r[0] for r in df.select(bucketize("age", census.AGE_SPLITS)).collect()]
    assert got == [0, 0, 1, 3, 3]
