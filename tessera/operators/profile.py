"""Table profiling: schema info, null, sentinel and distinct counts, numeric summaries, exact
and approximate quantiles, correlations, box-plot figures and histograms.

Each profile makes one scan of the input however many columns it covers: the columns are
unpivoted into (column_name, value) pairs and aggregated together.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import ordered_position


def type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value string, is_text); nulls are kept."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                        F.lit(isinstance(df.schema[c].dataType, T.StringType)).alias("is_text"))
               for c in cols]
    return df.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame, cols: list[str] | None = None,
                   sentinel: str | None = "?") -> DataFrame:
    """Per column: data_type, rows, non_null, nulls, sentinels (text cells exactly equal to the
    sentinel) and distinct_values (distinct non-null values, plus 1 when there is any null).
    One scan; values are counted per (column, value) and then per column."""
    cols = cols or df.columns
    long = _as_text(df, cols)
    per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    is_sent = (F.col("is_text") & (F.col("value") == F.lit(sentinel))) if sentinel is not None \
        else F.lit(False)
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_sent, F.col("n")).otherwise(0)).alias("sentinels"),
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"))
    types = df.sparkSession.createDataFrame(
        [(c, type_name(df, c)) for c in cols], "column_name string, data_type string")
    return (F.broadcast(types).join(prof, "column_name", "left")
            .select("column_name", "data_type",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["rows", "non_null", "nulls", "sentinels", "distinct_values"]]))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls per column (NaN counts as missing for floating columns), from one aggregate."""
    cols = cols or df.columns

    def missing(c):
        dt = df.schema[c].dataType
        cond = F.col(c).isNull()
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    wide = df.agg(*[missing(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "nulls")


def top_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: non_null, nulls, distinct_values (non-null only), the most frequent non-null
    value ``top`` (ties to the smallest value) and its count ``top_n``."""
    cols = cols or df.columns
    long = _as_text(df, cols)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"),
                                                             F.col("value").alias("v"))))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        best.alias("_best"),
    ).select("column_name", "non_null", "nulls", "distinct_values",
             F.col("_best.v").alias("top"), (-F.col("_best.neg")).cast("bigint").alias("top_n"))


def unpivot_numeric(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                    name: str = "column_name") -> DataFrame:
    """Long (keys..., column_name, value double) rows for the non-null cells of ``cols``."""
    keys = keys or []
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value"))
               for c in cols]
    return (df.select(*keys, F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))


def exact_quantiles(long: DataFrame, group_cols: list[str], probs: list[float],
                    value_col: str = "value") -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position p * (n - 1) of the sorted
    values of each group: (group..., p, value).

    Values are first counted per (group, value), positions come from distributed running totals
    of those counts, and only the two values around each wanted position are looked up. No group
    is ever sorted or collected in one task."""
    counts = long.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    cum = ordered_position(counts, [value_col], group_cols, weight="_c", out="_cum")
    cum = cum.withColumn("_start", F.col("_cum") - F.col("_c"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    wanted = (sizes.select(*group_cols, "_n",
                           F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
              .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
              .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos")))

    lookup = cum.select(*[F.col(g).alias(f"_k_{g}") for g in group_cols],
                        F.col(value_col).alias("_v"), "_start", "_cum")

    def at(idx: str, alias: str):
        cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group_cols] + [
            F.col("_start") <= F.col(idx), F.col(idx) < F.col("_cum")]
        return (wanted.join(lookup, cond, "inner")
                .select(*group_cols, "p", F.col("_v").alias(alias)))

    lo, hi = at("_lo", "_vlo"), at("_hi", "_vhi")
    return (wanted.join(lo, group_cols + ["p"]).join(hi, group_cols + ["p"])
            .select(*group_cols, "p",
                    (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) *
                     (F.col("_vhi") - F.col("_vlo"))).alias("value")))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std (null below 2 values), min, max and the linearly interpolated
    quartiles q1, median, q3 of each column's non-null values."""
    long = unpivot_numeric(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    return moments.join(qw, "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min", "max",
        "q1", "median", "q3")


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles in one pass (Greenwald-Khanna sketches merged map-side); the rank
    error is at most n / accuracy. Returns (column_name, p, value)."""
    long = unpivot_numeric(df, cols)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_v"))
    return agg.select("column_name", F.posexplode("_v").alias("_i", "value")).select(
        "column_name", F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i")).alias("p"),
        F.col("value").cast("double").alias("value"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, with the number of
    rows used; null when either column has zero variance there. Each row is expanded into its
    column pairs inside the scan and aggregated map-side, so the output of a partition is one
    row per pair and the plan stays small however many columns there are."""
    pairs = list(product(cols, cols))
    structs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.when(both, F.col(a).cast("double")).alias("x"),
                                F.when(both, F.col(b).cast("double")).alias("y")))
    long = df.select(F.inline(F.array(*structs)))
    agg = long.groupBy("column_a", "column_b").agg(
        F.count("x").cast("bigint").alias("n"), F.corr("x", "y").alias("_c"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    return agg.select("column_a", "column_b", "n",
                      F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_c")).alias("corr"))


def box_stats(long: DataFrame, group_cols: list[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot figures per group of a long (group..., value) table: q1, median, q3, whiskers at
    the most extreme values within ``whisker`` IQR of the quartiles, and the outlier count."""
    q = exact_quantiles(long, group_cols, [0.25, 0.5, 0.75])
    qw = q.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    fences = qw.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lf", F.col("q1") - whisker * F.col("_iqr")).withColumn(
        "_uf", F.col("q3") + whisker * F.col("_iqr"))
    joined = long.join(fences, group_cols)
    whisk = joined.groupBy(*group_cols).agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"))
    out = joined.join(whisk, group_cols).groupBy(*group_cols).agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) |
                   (F.col("value") > F.col("upper_whisker"))).cast("bigint").alias("outliers"))
    return (fences.join(whisk, group_cols).join(out, group_cols)
            .select(*group_cols, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "outliers"))


def equal_width_bins(value, lo, hi, bins: int):
    """Bin index 0..bins-1 of ``value`` over [lo, hi] in equal widths, last bin closed; every
    value is in bin 0 when hi = lo. The quotient only proposes a bin: the value is compared with
    the edges lo + bin * width, so it lies between the edges that are reported."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int")
    exact = (F.when(value < lo + raw * width, raw - 1)
             .when(value >= lo + (raw + 1) * width, raw + 1).otherwise(raw))
    return F.when(hi == lo, F.lit(0)).otherwise(F.greatest(F.lit(0), F.least(exact, F.lit(bins - 1))))


def class_histogram(long: DataFrame, group_cols: list[str], bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own range, zero-filled:
    (group..., bin, bin_start, bin_end, n)."""
    ranges = long.groupBy(*group_cols).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    binned = long.join(ranges, group_cols).withColumn(
        "bin", equal_width_bins(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*group_cols, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, group_cols + ["bin"], "left")
            .select(*group_cols, "bin",
                    (F.col("_lo") + F.col("bin") * width).alias("bin_start"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
