"""Remove lines that repeat an earlier line, exactly or nearly, anywhere in the corpus.

A line is the set of its runs of five words; a shorter line is one run, the whole line, and so
repeats only exactly. Prefix and length filters leave small families of lines that may match;
there each line is compared with the earlier ones until one is found whose Jaccard similarity is
0.8 or more. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.set_join import families, head_size, in_blocks
from tessera.llm.storage import saved, scratch, set_apart
from tessera.operators.joins import broadcast_if_small

WIDTH = 5
SLACK = 1
BLOCK = 256
#: More words than a line can hold.
MAX_WORDS = 1 << 30
#: White space inside a line other than the blank.
OTHER_GAP = r"[\x09\x0B-\x0D]"


def with_runs(lines: DataFrame) -> DataFrame:
    """``lines`` with ``runs``, the sorted distinct hashes of all runs of five of its ``words``,
    and their number ``n``. Each word is hashed once. A line with fewer words has one run."""
    # A run is a row of the word hashes and their shifted copies. Zipped arrays are built at once, while
    # looking up each neighbour of a word by its place costs more than the hashing itself.
    shifted = F.arrays_zip(*[F.slice("_one", k + 1, MAX_WORDS) for k in range(WIDTH)])
    full = F.slice(shifted, F.lit(1), F.greatest(F.size("_one") - WIDTH + 1, F.lit(1)))
    run = F.transform(full, lambda words: F.xxhash64(words))
    return (lines.withColumn("_one", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("runs", F.sort_array(F.array_distinct(run)))
            .withColumn("n", F.size("runs").cast("long")).drop("_one"))


def lines_of(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``print``, ``line_no``, ``words``) of each line that has a word, in
    lower case; ``print`` tells texts with the same id apart."""
    # A plain blank splits much faster than a pattern, so the rare other gaps become blanks first.
    blanks = F.when(F.col("text").rlike(OTHER_GAP), F.regexp_replace("text", OTHER_GAP, " ")).otherwise(F.col("text"))
    words = F.transform(F.split(F.lower(blanks), "\n"), lambda line: F.array_remove(F.split(line, " "), ""))
    # Spark works out a plain column again for every exploded row that shows it. A field of an
    # exploded struct is a stored value, so each text is hashed and split once.
    return (docs.select("doc_id", F.inline(F.array(F.struct(F.xxhash64("text").alias("print"), words.alias("lines")))))
            .select("doc_id", "print", F.posexplode("lines").alias("line_no", "words"))
            .filter(F.size("words") > 0))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``print``, ``line_no``) of every line of ``docs`` that has an equal or similar
    line before it. Lines come in the order of document id, then place in the text."""
    order = F.struct("doc_id", "print", "line_no")
    lines = saved(with_runs(lines_of(docs))
                  .select(order.alias("at"), F.xxhash64("words").alias("id"), F.xxhash64(F.lit(1), "words").alias("check"), "n",
                          (F.size("words") >= WIDTH).alias("long"),
                          F.slice("runs", F.lit(1), head_size(F.col("n"), SLACK).cast("int")).alias("head")))
    # Equal lines share an id, and the first of them stands for all.
    distinct = saved(lines.groupBy("id", "check").agg(F.min("at").alias("first"), F.min("n").alias("n"), F.count("*").alias("copies")))
    # A line that is one short run is similar to its copies only, and those are known by now.
    members = saved(in_blocks(families(lines.filter("long").select("id", "n", "head"), SLACK), BLOCK))

    # The words of the few lines in question are read again rather than kept for all lines.
    wanted = saved(distinct.join(members.select("id").distinct(), "id", "left_semi").select("id", F.col("first").alias("at"), "n"))
    theirs = docs.join(broadcast_if_small(wanted.select("at.doc_id").distinct()), "doc_id", "left_semi")
    runs = saved(with_runs(lines_of(theirs).withColumn("at", order).join(broadcast_if_small(wanted.select("id", "at")), "at"))
                 .select("id", "at", "n", "runs").dropDuplicates(["id"]))
    placed = members.join(runs, "id")
    block = placed.groupBy("family", F.col("own").alias("other")).agg(F.collect_list(F.struct("at", "n", "runs")).alias("block"))

    def matches(line: Column) -> Column:
        both = F.size(F.array_intersect(line["runs"], F.col("runs")))
        return (F.when(line["at"] >= F.col("at"), False)
                .when(4 * F.greatest(line["n"], F.col("n")) > 5 * F.least(line["n"], F.col("n")), False)
                .otherwise(9 * both >= 4 * (line["n"] + F.col("n"))))

    similar = saved(placed.join(block, "family").filter(F.exists("block", matches)).select("id").distinct())
    repeated = (distinct.join(similar.withColumn("similar", F.lit(True)), "id", "left")
                .filter((F.col("copies") > 1) | F.col("similar")).select("id", "check", "first", "similar"))
    return (lines.select("id", "check", "at").join(repeated, ["id", "check"])
            .filter(F.col("similar").isNotNull() | (F.col("at") != F.col("first"))).select("at.*").distinct())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``lines_removed``.

    Blank lines stay. A null text stays null. Rows with equal id and text are one document and
    keep the same lines. A column that is already named ``lines_removed`` is replaced; all others
    stay as they are."""
    plain, given = set_apart(docs.drop("lines_removed"), "doc_id", "text")
    with scratch(docs.sparkSession):
        removed = saved(repeated_lines(plain.select("doc_id", "text"))
                        .groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print"))
                        .agg(F.collect_list("line_no").alias("_gone")), outlives=True)
    gone = F.coalesce("_gone", F.array().cast("array<int>"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    changed = (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.xxhash64("text") == F.col("_print"))
    return (plain.join(broadcast_if_small(removed), changed, "left")
            .withColumn("lines_removed", F.size(gone))
            .withColumn("text", F.when(F.col("lines_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .select(*given, "lines_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
