"""Projection, renaming, casting and cleaning operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_by_position(df: DataFrame, mapping: dict[int, str]) -> DataFrame:
    """Rename by 0-based column position, all at once, so a shift such as q7_0 -> q7_1 while
    q7_1 -> q7_2 never collides."""
    return df.toDF(*[mapping.get(i, c) for i, c in enumerate(df.columns)])


def sentinel_to_null(df: DataFrame, token: str = "?", cols: list[str] | None = None) -> DataFrame:
    """Turn cells whose whole value equals ``token`` into null in every (or the listed) string
    column; values are compared exactly, without trimming."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(cols or text) & set(text)
    return df.select(*[F.when(F.col(c) == F.lit(token), F.lit(None).cast("string"))
                       .otherwise(F.col(c)).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (default: every column)."""
    return df.na.drop(how="any", subset=subset)


def fill_missing(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Fill nulls, and only nulls, with a constant per column."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                       else F.col(c) for c in df.columns])


def recode(col, groups: dict[str, list[str]], strict: bool = False):
    """Merge category values into cohorts: ``{"18-34": ["18-24", "25-34"], ...}``. Unmapped
    values become null, or raise an error when ``strict``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for cohort, members in groups.items():
        cond = c.isin(*members)
        expr = F.when(cond, F.lit(cohort)) if expr is None else expr.when(cond, F.lit(cohort))
    fallback = (F.when(c.isNull(), F.lit(None).cast("string"))
                .otherwise(F.raise_error(F.concat(F.lit("unmapped value: "), c)))) \
        if strict else F.lit(None).cast("string")
    return expr.otherwise(fallback)


def as_category(col, levels: list[str]):
    """An ordered category: (value when it is one of ``levels`` else null, 1-based rank)."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(v) for v in levels])
    value = F.when(c.isin(*levels), c)
    rank = F.when(value.isNotNull(), F.array_position(arr, c).cast("int"))
    return value, rank


def bucketize(col, splits: list[float]):
    """Bucket index for splits [s0, s1, ..., sn]: [s_i, s_(i+1)) with the last bucket closed.
    A value outside [s0, sn] (or null) fails the job rather than producing a row."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = float(splits[i]), float(splits[i + 1])
        cond = (c >= lo) & ((c < hi) if i < len(splits) - 2 else (c <= hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.raise_error(
        F.concat(F.lit("value outside bucket range: "), c.cast("string")))).cast("int")


def drop_rare_classes(df: DataFrame, cols: list[str], min_count: int = 10) -> DataFrame:
    """Drop rows whose value of each column in turn has fewer than ``min_count`` rows, counting
    again after every column (a semi join against the frequent values)."""
    for c in cols:
        keep = (df.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_count).select(c))
        df = df.join(keep, [c], "left_semi")
    return df
