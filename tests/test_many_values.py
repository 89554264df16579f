"""Results that must hold for wide, crowded or skewed inputs."""

from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.tabulate import crosstab
from tessera.plans import images, products
from tessera.session import source_path, spread


def test_crosstab_of_many_categories(spark):
    rows = spark.range(12_000).select(F.lit("all").alias("r"), F.col("id").cast("string").alias("c"))
    one = spark.createDataFrame([("other", "7"), (None, "7"), ("other", None)], "r string, c string")
    out = crosstab(rows.unionByName(one), "r", "c")
    assert out.count() == 24_000
    assert out.filter("r = 'other' AND n > 0").collect() == [("other", "7", 1)]


def test_approximate_area_of_crowded_scores(spark):
    # Nearly all scores sit close to 0, many are equal, and positives are rare.
    u = F.rand(3)
    rows = spark.range(60_000).select(
        F.lit("m").alias("model"), (F.col("id") % 50 == 0).cast("int").alias("actual"), u.alias("u"))
    rows = rows.withColumn("score", F.when(F.col("u") < 0.2, 1e-7).when(F.col("u") > 0.999, F.col("u") * 1e6)
                           .otherwise(F.pow("u", 12) * F.when(F.col("actual") == 1, 3e-6).otherwise(1e-6))).checkpoint()
    exact = metrics.roc_auc(rows, ["model"]).first().roc_auc
    assert abs(metrics.approx_roc_auc(rows, ["model"]).first().roc_auc - exact) < 0.003


def test_approximate_area_without_positives(spark):
    rows = spark.createDataFrame([("m", 0, 0.5), ("m", 0, 0.1)], "model string, actual int, score double")
    assert metrics.approx_roc_auc(rows, ["model"]).first().roc_auc is None


def test_spread_starts_no_job(spark, small):
    df = products.listings(spark, small)
    grouped = df.join(df.groupBy("level_1").count(), "level_1")
    spark.sparkContext.setJobGroup("spread", "no job may run")
    try:
        wide = spread(grouped, "listing_id")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setJobGroup("tests", "tests")
    assert wide.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_curated_photos(spark, medium):
    curated = images.pets_dataset_curation(spark, medium)
    balanced = images.image_class_balance(spark, medium)
    assert curated.select("path").exceptAll(balanced.select("path")).count() == 0
    assert curated.count() == balanced.count() == curated.select("path").distinct().count() > 0
    assert curated.filter("content IS NULL OR length <> octet_length(content)").count() == 0
    listed = spark.read.parquet(source_path(spark, medium, "tables", "pets_curation_quarantine"))
    verdicts = images.image_file_quarantine(spark, medium)
    assert listed.filter("reason IS NULL").count() == 0
    assert listed.count() == verdicts.filter("NOT readable").count() > 0


def test_top_level_indicators(spark, small):
    df = products.listings(spark, small)
    counts = [r[0] for r in df.filter("level_1 IS NOT NULL").groupBy("level_1").agg(F.count("*").alias("n")).sort("level_1").select("n").collect()]
    out = products.product_level_indicators(spark, small)
    rows = [r.indicators for r in out.collect()]
    assert len(rows) == df.count()
    assert [sum(column) for column in zip(*rows)] == counts
    wide = spark.read.parquet(source_path(spark, small, "tables", "product_level_columns"))
    assert len(wide.columns) == len(counts) + 1 and wide.count() == len(rows)


def test_spread_adds_partitions_with_the_input(spark, tmp_path, monkeypatch):
    from tessera import session
    spark.range(20_000).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    cores = spark.sparkContext.defaultParallelism
    assert session.spread(rows, "id").rdd.getNumPartitions() == cores
    monkeypatch.setattr(session, "SPREAD_BYTES", 2000)
    assert session.spread(rows, "id").rdd.getNumPartitions() > 4 * cores


def test_modelling_rows_are_dealt_to_small_partitions(spark, small, tmp_path):
    """Tree ensembles hold far more of a row than its files do, so 5 MB of records make more partitions
    than there are cores."""
    from tessera.plans import census
    few = census.census(spark, small).filter("native_country <> '?' AND workclass <> '?' AND occupation <> '?'").limit(10)
    many = few.drop("record_id", "fnlwgt").crossJoin(spark.range(60_000).select("id")).withColumns(
        {"record_id": F.monotonically_increasing_id(), "fnlwgt": F.xxhash64("id", "age")}).drop("id")
    many.coalesce(1).write.parquet(f"{tmp_path}/census_records.parquet")
    frame = census.modelling_frame(spark, str(tmp_path))
    assert frame.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
