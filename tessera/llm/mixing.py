"""Mix document sources to target weights along a time-varying curriculum.

Every source has a weight that changes linearly over training. The integral of its schedule is
the number of words training demands from it by a given moment; inverting that demand gives the
moment at which each of its documents is due. Sources smaller than their demand are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import set_apart
from tessera.llm.words import WORD

WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
CHUNK_ROWS = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   ramps: tuple[float, ...] = RAMPS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``weight``, ``ramp`` and ``target`` to a table with one row per source (``source``,
    ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the total size by
    weight. No target exceeds ``max_repeats`` times its source; the excess goes to the others by
    weight. That settles at one level L with target = least(max_repeats * size, L * weight), so
    the sources are sorted by the level at which each is full and L is read off running sums.
    The windows run over the table of sources, not over documents."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn + 1).cast("int"))
    ranked = (sources.withColumns({"weight": pick(weights), "ramp": pick(ramps)})
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("_full", F.col("_cap") / F.col("weight")))
    by_level = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source that is not full at the level left for it and its followers sets L.
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level")))
                        .over(everything))
            .withColumn("target", F.least(F.col("_cap"), F.col("_level") * F.col("weight")))
            .drop("_cap", "_full", "_level"))


def due(share: Column, ramp: Column) -> Column:
    """The moment in [0, 1] at which a source has given ``share`` of its target. Its weight
    follows 1 + ramp * (2t - 1), whose integral (1 - ramp) * t + ramp * t^2 is inverted."""
    low = F.lit(1.0) - ramp
    return 2 * share / (low + F.sqrt(low * low + 4 * ramp * share))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                ramps: tuple[float, ...] = RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` and any others) with ``size`` (words),
    ``source_size``, ``target`` (of the source), ``taken`` (words the mix takes, repeats counted)
    and ``positions`` (moments from 0 to 1 at which training reads the document), sorted by first
    position; documents that the mix leaves out come last, with no positions.

    Inside a source the order is a hash of id and text, so reruns agree. The last document that
    a source gives may be cut to meet the target. Null and blank texts have size 0 and are never
    taken. Equal rows are separate rows. Columns of the input named like an added one are
    replaced; all others stay as they are. A large source is cut into chunks of about 4096 rows whose sizes are summed first,
    so no task holds a whole source."""
    added = ("size", "source_size", "target", "taken", "positions")
    key = F.xxhash64("doc_id", "text")
    plain, given = set_apart(docs.drop(*added), "doc_id", "text", "source")
    sized = (plain
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_key", key))
    spots = sized.select("source", "size", "_key").checkpoint()

    sources = source_targets(
        spots.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")),
        weights, ramps, max_repeats)
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target",
                             F.col("ramp").alias("_ramp"), F.ceil(F.col("_rows") / CHUNK_ROWS).alias("_chunks"))
    chunk = F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * F.col("_chunks"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))

    totals = (spots.join(sources, same("source", "_source")).groupBy("_source", chunk.alias("_chunk"))
              .agg(F.sum("size").alias("_total"), F.first("source_size").alias("source_size"),
                   F.first("target").alias("target"), F.first("_ramp").alias("_ramp"),
                   F.first("_chunks").alias("_chunks")))
    run = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.withColumn("_offset", F.sum("_total").over(run) - F.col("_total"))

    placed = (sized.join(sources.select(F.col("_source").alias("_s"), F.col("_chunks").alias("_n")),
                         same("source", "_s"))
              .withColumn("_c", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * F.col("_n")))
              .join(offsets, same("source", "_source") & (F.col("_c") == F.col("_chunk"))))
    inside = (Window.partitionBy("_source", "_chunk").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("_offset") + F.sum("size").over(inside) - F.col("size")
    budget = F.round("target").cast("long")
    passes = [F.col("_start") + F.lit(i) * F.col("source_size") for i in range(max_repeats)]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), budget - p)) for p in passes]
    moments = [F.when(t > 0, due(F.least(F.lit(1.0), p / F.col("target")), F.col("_ramp")))
               for p, t in zip(passes, taken)]
    return (placed.withColumn("_start", start)
            .withColumn("taken", sum(taken[1:], taken[0]))
            .withColumn("positions", F.array_compact(F.array(*moments)))
            .withColumn("_first", F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)))
            .orderBy("_first", "_key")
            .select(*given, *added))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 5, 2 and 1 in turn, with the
    moments of training at which it is read."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "positions")
