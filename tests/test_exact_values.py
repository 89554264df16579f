"""Values at the edges of rounding, binning and ordering rules."""

from pyspark.sql import functions as F

from tessera.functions.columns import normalize_text, percent
from tessera.operators.graph import component_labels
from tessera.operators.profile import class_histogram


def test_percent_rounds_once(spark):
    rows = spark.createDataFrame([(2, 40001, 0.0), (351, 4000, 8.78), (1, 3, 33.33), (0, 7, 0.0), (5, 0, None)],
                                 "n long, total long, want double")
    assert all(r.got == r.want for r in rows.withColumn("got", percent("n", "total")).collect())
    even = rows.filter("n = 351").select(percent("n", "total", half_even=True)).first()[0]
    assert even == 8.78


def test_histogram_counts_lie_between_their_edges(spark):
    values = [round(11.03 + 0.01 * i, 2) for i in range(381)]
    long = spark.createDataFrame([("x", v) for v in values], "feature string, value double")
    for r in class_histogram(long, ["feature"]).collect():
        last = r.bin == 9
        inside = [v for v in values if r.bin_start <= v and (v < r.bin_end or last)]
        assert r.n == len(inside)


def test_normalised_text_keeps_digits_only(spark):
    assert spark.range(1).select(normalize_text(F.lit("Ab ½ Ⅷ 7é!"))).first()[0] == "ab   7é"


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert component_labels(chain).select("component_id").distinct().collect() == [(0,)]
