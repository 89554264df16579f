"""Survey tabulation: multi-answer repair and frequencies, split answers, Likert tables,
cohort crosstabs, banner tables and comparison with published shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import percent, safe_divide
from tessera.operators.tabulate import shares_within, zero_fill


def expand_select_all(df: DataFrame, flag: str, options: list[str]) -> DataFrame:
    """Where the 'all of the above' flag is 1, set every real option to 1."""
    return df.withColumns({o: F.when(F.col(flag) == 1, F.lit(1)).otherwise(F.col(o))
                           for o in options})


def flag_no_selection(df: DataFrame, options: list[str], none_col: str) -> DataFrame:
    """Tick 'none' for a respondent who ticked none of ``options``."""
    return df.withColumn(none_col, F.when(F.greatest(*[F.col(o) for o in options]) == 0,
                                          F.lit(1)).otherwise(F.col(none_col)))


def multi_response_frequency(df: DataFrame, key: str, options: list[str],
                             value: int = 1, digits: int = 2) -> DataFrame:
    """Count and percent of respondents (distinct keys) ticking each option, from one aggregate;
    the percents may add to more than 100."""
    wide = df.agg(F.count_distinct(key).alias("_base"),
                  *[F.count_if(F.col(o) == value).alias(o) for o in options])
    long = wide.unpivot(["_base"], options, "option", "n")
    return long.select("option", F.col("n").cast("bigint").alias("n"),
                       percent(F.col("n"), F.col("_base"), digits).alias("percent"))


def split_multi_answer(df: DataFrame, key: str, cols: list[str], sep: str = ",") -> DataFrame:
    """One row per distinct (key, question, answer): cells split on ``sep``, pieces trimmed,
    empty pieces dropped, case kept."""
    pieces = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("question"), F.split(F.col(c), sep).alias("_parts"))
        for c in cols])))
    return (pieces.select(key, "question", F.explode("_parts").alias("answer"))
            .withColumn("answer", F.trim("answer")).filter(F.col("answer") != "")
            .distinct())


def likert_counts(df: DataFrame, items: dict[str, str], levels: list[str],
                  fill: str | None = "Neutral") -> DataFrame:
    """(family, item, level, level_rank, n) for every item and level, zero-filled; nulls are
    filled with ``fill`` and values outside ``levels`` are left out."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(item).alias("item"),
                 (F.coalesce(F.col(item), F.lit(fill)) if fill else F.col(item)).alias("level"))
        for item, fam in items.items()])))
    counts = (cells.filter(F.col("level").isin(*levels))
              .groupBy("family", "item", "level").agg(F.count(F.lit(1)).alias("n")))
    keys = df.sparkSession.createDataFrame([(fam, item) for item, fam in items.items()],
                                           "family string, item string")
    grid = zero_fill(counts, keys, "level", levels, ["family", "item"])
    rank = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col("level")).cast("int")
    return grid.withColumn("level_rank", rank)


def likert_table(counts: DataFrame, top_level: str, digits: int = 2) -> DataFrame:
    """Counts, row percents (rounded) and item_rank within the family by the unrounded share of
    ``top_level``, descending, ties by item number."""
    t = counts.join(counts.groupBy("item").agg(F.sum("n").alias("_tot")), "item")
    t = t.withColumn("percent", percent(F.col("n"), F.col("_tot"), digits))
    top = (t.filter(F.col("level") == top_level)
           .select("family", "item", safe_divide("n", "_tot").alias("_share"),
                   F.split(F.col("item"), "_").getItem(1).cast("int").alias("_num")))
    # One row per item: a handful of rows per family.
    w = Window.partitionBy("family").orderBy(F.desc("_share"), F.asc("_num"))
    ranks = top.select("item", F.row_number().over(w).cast("int").alias("item_rank"))
    return t.join(ranks, "item").select("family", "item", "level", "level_rank",
                                        F.col("n").cast("bigint").alias("n"), "percent",
                                        "item_rank")


def likert_diverging(counts: DataFrame, levels: list[str]) -> DataFrame:
    """Bar extents around the scale midpoint: level j spans from the summed percents of the
    levels below it minus the percents left of the midpoint (the middle level split in half)."""
    k = len(levels)
    mid = (k + 1) / 2
    t = counts.join(counts.groupBy("item").agg(F.sum("n").alias("_tot")), "item")
    t = t.withColumn("_p", F.lit(100.0) * safe_divide("n", "_tot"))
    per_item = t.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("level_rank", "_p"))).alias("_m"))
    # left of the midpoint: the levels below it, plus half the middle level on odd scales
    left = sum((F.coalesce(F.col("_m")[r], F.lit(0.0)) for r in range(1, int(mid))),
               F.lit(0.0))
    if k % 2 == 1:
        left = left + F.coalesce(F.col("_m")[int(mid)], F.lit(0.0)) / 2
    joined = t.join(per_item, "item")
    before = F.aggregate(
        F.map_values(F.map_filter("_m", lambda r, v: r < F.col("level_rank"))),
        F.lit(0.0), lambda a, v: a + v)
    start = before - left
    return joined.select("item", "level", start.alias("bar_start"),
                         (start + F.col("_p")).alias("bar_end"))


def top_box(counts: DataFrame, positive: list[str], neutral: list[str], negative: list[str],
            digits: int = 2) -> DataFrame:
    """Positive, neutral and negative percent per item, summed from counts, rounded last."""
    agg = counts.groupBy("item").agg(
        F.sum("n").alias("_tot"),
        *[F.sum(F.when(F.col("level").isin(*lv), F.col("n")).otherwise(0)).alias(name)
          for name, lv in (("_pos", positive), ("_neu", neutral), ("_neg", negative))])
    return agg.select("item", percent("_pos", "_tot", digits).alias("positive"),
                      percent("_neu", "_tot", digits).alias("neutral"),
                      percent("_neg", "_tot", digits).alias("negative"))


def cohort_crosstab(df: DataFrame, cohort: str, row: str, col: str) -> DataFrame:
    """Counts per (cohort, row, col) with percent of the cohort, so each cohort sums to 100."""
    used = df.filter(F.col(cohort).isNotNull() & F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = used.groupBy(cohort, row, col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return shares_within(counts, "n", [cohort], "percent", scale=100.0)


def banner_table(df: DataFrame, answer: str, demographics: list[str],
                 base: str = "variable") -> DataFrame:
    """One answer against stacked demographics: for each answer, variable and value, n and the
    share among respondents with that answer and a non-null value of the variable; the stacked
    share divides by the number of variables, as a stacked banner does."""
    long = df.filter(F.col(answer).isNotNull()).select(
        F.col(answer).alias("answer"), F.inline(F.array(*[
            F.struct(F.lit(d).alias("variable"), F.col(d).cast("string").alias("value"))
            for d in demographics]))).filter(F.col("value").isNotNull())
    counts = long.groupBy("answer", "variable", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    out = shares_within(counts, "n", ["answer", "variable"], "share")
    return out.withColumn("stacked_share", F.col("share") / F.lit(float(len(demographics))))


def compare_to_benchmark(observed: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Full outer join of observed and published shares on (question, category), with the gap
    in percentage points (null when either side is missing)."""
    b = benchmark.dropDuplicates(["question", "category"]).select(
        "question", "category", F.col("share").alias("benchmark_share"))
    qs = b.select("question").distinct()
    o = observed.join(qs, "question", "left_semi")
    j = o.join(b, ["question", "category"], "full_outer")
    return j.select("question", "category", "observed_share", "benchmark_share",
                    (F.lit(100.0) * (F.col("observed_share") - F.col("benchmark_share")))
                    .alias("gap_points"))
