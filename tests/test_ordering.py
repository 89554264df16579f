"""Distributed ranks and running totals against a plain sort."""

from pyspark.sql import functions as F

from tessera.operators.ordering import ordered_position


def test_rank_with_a_common_opening_and_repeated_leading_keys(spark):
    """Made-up terms that share their first 40 characters, and a leading key with two values."""
    df = spark.range(5000).select((F.col("id") % 2).alias("lead"),
                                  F.concat(F.lit("x" * 40), F.lpad((F.col("id") * 37 % 5000).cast("string"), 6, "0")).alias("term"))
    got = {(r.lead, r.term): r.position for r in ordered_position(df, ["lead", "term"]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(got))} and len(got) == 5000


def test_running_sums_in_groups_of_very_different_size(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 2900, "big").otherwise("small").alias("g"), "id", (F.col("id") % 7).alias("w"))
    rows = ordered_position(df, [F.col("id").desc()], ["g"], weight="w", out="total", sums={"ids": "id"}).collect()
    totals = {}
    for r in sorted(rows, key=lambda r: -r.id):
        w, ids = totals.get(r.g, (0, 0))
        totals[r.g] = w + r.w, ids + r.id
        assert (r.total, r.ids) == totals[r.g]
    assert len(rows) == 3000


def test_rows_of_one_range_are_not_all_rows(spark):
    """Many equal leading keys still spread over several ranges."""
    df = spark.range(20000).select(F.lit(1).alias("lead"), "id")
    ranged = df.repartitionByRange(8, "lead", "id")
    assert ranged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 10000
    assert ordered_position(df, ["lead", "id"]).filter("position != id + 1").isEmpty()


def test_positions_from_many_ranges_need_no_second_shuffle(spark):
    """Each range is numbered where it is stored, so no task holds several of them."""
    ranked = ordered_position(spark.range(20000).select((F.col("id") * 7 % 20000).alias("id")), ["id"], ranges=40)
    assert ranked.filter("position != id + 1").isEmpty() and ranked.count() == 20000
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_range" not in plan.split("BroadcastExchange")[0]
