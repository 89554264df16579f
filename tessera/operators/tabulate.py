"""Counts, shares and contingency tables in long form: (row, col, n, ...).

Grand totals are scalar subqueries (``DataFrame.scalar``), so a share never needs a join with
a one-row table; zero-filled grids explode one array of category values into the distributed
list of row keys, so no product of two tables is ever planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import percent, safe_divide


def row_total(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar-subquery Column."""
    return df.select(F.count(F.lit(1))).scalar()


def category_values(df: DataFrame, col: str) -> Column:
    """The distinct non-null values of a category column as one array, a scalar subquery. It is as
    long as one row of the crosstab is wide."""
    return df.select(F.collect_set(col)).scalar()


def group_count(df: DataFrame, by: list[str], dropna: bool = False) -> DataFrame:
    """Rows per group; null keys form their own group unless ``dropna``."""
    if dropna:
        df = df.na.drop(subset=by)
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def group_share(df: DataFrame, by: list[str], digits: int | None = 2) -> DataFrame:
    """Count and percent of the grand total per group (null keys are a group)."""
    # The total is a column of its own, as the share refers to it several times.
    return (group_count(df, by).withColumn("_total", row_total(df))
            .select(*by, "n", percent(F.col("n"), F.col("_total"), digits).alias("percent")))


def top_categories(df: DataFrame, col: str, k: int = 10, digits: int | None = 2) -> DataFrame:
    """The k most frequent non-null values of ``col`` with their share of all rows (shares are
    taken before the cut; nulls count in the base but never rank). Ties go to the smaller value.
    The cut is a top-k (``TakeOrderedAndProject``), not a sort of all groups."""
    shares = group_share(df, [col], digits).filter(F.col(col).isNotNull())
    top = shares.orderBy(F.desc("n"), F.asc(col)).limit(k)
    # k rows at most: a tiny local sort assigns the ranks.
    rows = top.select(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v"),
                               F.col("n").alias("n"), F.col("percent").alias("pct")).alias("s"))
    ranked = rows.agg(F.sort_array(F.collect_list("s")).alias("a"))
    return ranked.select(F.posexplode("a").alias("i", "s")).select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("s.v").alias(col),
        F.col("s.n").alias("n"), F.col("s.pct").alias("percent"))


def zero_fill(counts: DataFrame, row_keys: DataFrame, col: str, values: list | Column,
              key_cols: list[str], n_col: str = "n") -> DataFrame:
    """Give every row key a row for each value of ``col`` in ``values`` (a list or an array
    column), with ``n_col`` 0 where ``counts`` has none."""
    if isinstance(values, list):
        values = F.array(*[F.lit(v) for v in values])
    grid = row_keys.withColumn(col, F.explode(values))
    return (grid.join(counts, key_cols + [col], "left")
            .withColumn(n_col, F.coalesce(F.col(n_col), F.lit(0)).cast("bigint")))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Two-way counts over the rows where both keys are non-null, zero-filled over the product of
    the observed values: (row, col, n)."""
    used = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = used.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    values = category_values(used, col)
    rows = counts.select(row).distinct()
    return zero_fill(counts, rows, col, values, [row]).select(row, col, "n")


def crosstab_margins(df: DataFrame, row: str, col: str, total: str = "total") -> DataFrame:
    """Zero-filled two-way counts plus a ``total`` row per column value, a ``total`` column per
    row value and the grand total, from one ``cube``."""
    used = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    cube = used.cube(row, col).agg(F.count(F.lit(1)).alias("n"),
                                   F.grouping(row).alias("_gr"), F.grouping(col).alias("_gc"))
    margins = cube.filter((F.col("_gr") == 1) | (F.col("_gc") == 1)).select(
        F.when(F.col("_gr") == 1, F.lit(total)).otherwise(F.col(row).cast("string")).alias(row),
        F.when(F.col("_gc") == 1, F.lit(total)).otherwise(F.col(col).cast("string")).alias(col),
        F.col("n").cast("bigint").alias("n"))
    cells = crosstab(used, row, col).select(F.col(row).cast("string").alias(row),
                                            F.col(col).cast("string").alias(col), "n")
    return cells.unionByName(margins)


def shares_within(df: DataFrame, n_col: str, within: list[str], out: str,
                  scale: float = 1.0) -> DataFrame:
    """Add ``out`` = scale * n / (sum of n over rows with the same ``within`` keys); with no
    keys the base is the grand sum, as a scalar subquery."""
    if not within:
        base = df.select(F.sum(n_col)).scalar()
        return df.withColumn(out, F.lit(scale) * safe_divide(F.col(n_col), base))
    base = df.groupBy(*within).agg(F.sum(n_col).alias("_base"))
    return (df.join(base, within)
            .withColumn(out, F.lit(scale) * safe_divide(F.col(n_col), F.col("_base")))
            .drop("_base"))


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled counts with ``share_all`` (of the whole table) and ``share_row`` (of the
    row's total); rows with a null key are left out of every base."""
    ct = crosstab(df, row, col)
    ct = shares_within(ct, "n", [], "share_all")
    return shares_within(ct, "n", [row], "share_row")
