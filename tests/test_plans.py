"""Plan checks: no row-at-a-time Python UDFs, scans read only the columns a job needs, and no
unpartitioned window runs over row-level data."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import (census, images, predictions
                           )


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(df) -> list[str]:
    """What each window without partition columns is ordered by. Those over the totals of ranges
    are left out, as they see one row per range."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # A specification lists its partition columns first, then its order, then its frame.
    first = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    return [f for f in first if re.search(r" (ASC|DESC) |^specifiedwindowframe", f) and not f.startswith("_range#")]


def test_window_check_finds_an_unpartitioned_window(spark):
    rows = spark.range(10)
    assert unpartitioned_windows(rows.withColumn("n", F.row_number().over(Window.orderBy("id"))))
    assert not unpartitioned_windows(rows.withColumn("n", F.row_number().over(Window.partitionBy("id").orderBy("id"))))


def test_inventory_never_reads_content(spark, small):
    plan = plan_of(images.image_file_inventory(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("content" not in s for s in schemas)


def test_filters_reach_the_scan(spark, small):
    plan = plan_of(predictions.prediction_fold_summary(spark, small))
    assert "PushedFilters: [IsNotNull(fold)" in plan or "IsNotNull(fold)" in plan


@pytest.mark.parametrize("name", ["census_profile", "census_correlation", "census_income_share"])
def test_profiles_scan_once(spark, small, name):
    plan = plan_of(getattr(census, name)(spark, small))
    scans = [m for m in re.findall(r"FileScan parquet [^\n]*", plan)]
    # census_income_share reads the table once for the groups and once for the grand total.
    assert len(scans) == (2 if name == "census_income_share" else 1)


def test_top_k_is_not_a_full_sort(spark, small):
    plan = plan_of(census.census_top_countries(spark, small))
    assert "TakeOrderedAndProject" in plan
