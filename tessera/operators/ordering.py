"""Global ranks and running totals without a single-task window.

A window with no ``partitionBy`` moves every row into one task. Instead rows are dealt into ranges
of the whole sort key, as many as the session has shuffle partitions, and stored once. Each range
is totalled, the small table of range totals is turned into offsets, and the running total is
taken inside each range only. All steps read the stored rows, so they agree on the ranges. Plain
positions need no second shuffle: each range is stored in order, with its rows numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import shared_dir


def ordered_position(df: DataFrame, order_cols: list, partition_cols: list[str] | None = None,
                     weight: str | Column | None = None, out: str = "position",
                     sums: dict | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row (or the inclusive running sum of
    ``weight``) in the order ``order_cols`` within ``partition_cols``. ``sums`` maps further
    output names to columns whose inclusive running sums are added the same way.

    The order columns must form a total order, as positions would otherwise depend on the
    physical layout. Rows with a null in ``partition_cols`` are left out. ``ranges`` sets how many
    ranges there are, for tables too large for the session's number of partitions.
    """
    parts = list(partition_cols or [])
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if weight is None and not parts and not sums:
        return _numbered(df, order, out, ranges)
    weights = {out: F.lit(1) if weight is None else weight, **(sums or {})}
    weights = {k: F.col(w) if isinstance(w, str) else w for k, w in weights.items()}
    places = range(len(weights))

    shared_dir(df.sparkSession)  # the stored rows need a shared folder
    ranged = (df.withColumns({f"_w{i}": w for i, w in enumerate(weights.values())})
              .repartitionByRange(*[ranges] * bool(ranges), *parts, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(f"_w{i}").alias(f"_t{i}") for i in places])
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.select(*parts, "_range", *[
        (F.sum(f"_t{i}").over(before) - F.col(f"_t{i}")).alias(f"_o{i}") for i in places])
    inside = (Window.partitionBy(*parts, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.join(broadcast_if_small(offsets), parts + ["_range"])
            .withColumns({k: F.col(f"_o{i}") + F.sum(f"_w{i}").over(inside) for i, k in enumerate(weights)})
            .drop("_range", *[f"_w{i}" for i in places], *[f"_o{i}" for i in places]))


def _numbered(df: DataFrame, order: list[Column], out: str, ranges: int | None) -> DataFrame:
    """``df`` with ``out``, the 1-based position of each row in the order ``order``."""
    shared_dir(df.sparkSession)  # the stored rows need a shared folder
    # The id has the number of the range above its lowest 33 bits, and in them the place in the range.
    ranged = (df.repartitionByRange(*[ranges] * bool(ranges), *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumns({"_range": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1})
              .drop("_id").checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", (F.sum("_n").over(before) - F.col("_n")).alias("_before")))
    return (ranged.join(F.broadcast(offsets), "_range").withColumn(out, F.col("_before") + F.col("_place"))
            .drop("_range", "_place", "_before"))
