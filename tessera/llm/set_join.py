"""Exact candidates for joins of sets at a Jaccard similarity of 0.8 or more.

Sets of sizes a and b that similar share at least 4/9 of a + b, hence at least 4/5 of each size,
and a is at least 4/5 of b. So if the tokens of all sets are put in one order, the two must share
some of their first tokens. The filter runs twice. In hash order, the head of a set must share a
stated number of tokens with the head of any match; tokens that no other head has cannot be among
them, and most sets end here. What is left of each head is then ordered by rarity, where a match
must share one of the few rarest tokens.

Sets that share a rare token form a family, named after its smallest member. Families are what
the exact comparison works on: their number of rows grows with the sets, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved


def least_overlap(n: Column) -> Column:
    """Tokens that a set of ``n`` shares with any match: 4/5 of them, rounded up."""
    return F.floor((n * 4 + 4) / 5)


def head_overlap(n: Column, slack: int) -> Column:
    """Tokens that the heads of two matches share when the smaller set has ``n``."""
    return F.least(least_overlap(n), F.floor(n / 32) + slack)


def head_size(n: Column, slack: int) -> Column:
    """Tokens of a set of ``n``, in the common order, that make its head."""
    return n - least_overlap(n) + head_overlap(n, slack)


def head_length(n: int, slack: int) -> int:
    """``head_size`` of one set, for tokens cut in Python."""
    least = (n * 4 + 4) // 5
    return n - least + min(least, n // 32 + slack)


def families(sets: DataFrame, slack: int) -> DataFrame:
    """(``family``, ``id``) with two or more ids in each family, such that any two sets with a
    similarity of 0.8 or more are in a family together.

    ``sets`` has an ``id``, the number ``n`` of distinct tokens and the ``head``: the first
    ``head_size(n, slack)`` tokens in ascending order. Rows with the same id are one set. More
    slack drops more sets early but makes longer heads."""
    spots = sets.select("id", "n", F.explode("head").alias("token"))
    repeated = saved(spots.groupBy("token").agg(F.count("*").alias("rows"), F.min("id").alias("low"), F.max("id").alias("high"))
                     .filter("low < high").select("token", "rows"))
    shared = head_overlap(least_overlap(F.col("n")), slack)
    rarest = saved(spots.join(repeated, "token").groupBy("id", "n")
                   .agg(F.collect_set(F.struct("rows", "token")).alias("tokens"))
                   .filter(F.size("tokens") >= shared)
                   .select("id", F.explode(F.slice(F.sort_array("tokens"), F.lit(1), (F.size("tokens") - shared + 1).cast("int"))).alias("t"))
                   .select("id", F.col("t.token").alias("token")))
    named = rarest.groupBy("token").agg(F.min("id").alias("family"), F.count("*").alias("rows")).filter("rows > 1")
    return rarest.join(named, "token").select("family", "id").distinct()


def in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal each family into blocks of about ``block`` members: adds ``own`` (the row's block)
    and ``blocks``. Families left with one member are dropped."""
    sizes = (members.groupBy("family").agg(F.count("*").alias("_n")).filter("_n > 1")
             .select("family", F.ceil(F.col("_n") / block).cast("int").alias("blocks")))
    return members.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
