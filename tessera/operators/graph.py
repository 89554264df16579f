"""Undirected multi-layer graphs held as edge tables: canonical edges, layer and node summaries,
and connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_edges(edges: DataFrame, nodes: DataFrame, node_id: str = "stop_id"):
    """(canonical, quarantine): links written as a = smaller, b = larger id, one per
    (layer, a, b) with the largest weight; self-loops and links to unknown nodes go to the
    quarantine table with a reason."""
    src_ids = nodes.select(F.col(node_id).alias("_s"), F.lit(True).alias("_sk"))
    dst_ids = nodes.select(F.col(node_id).alias("_d"), F.lit(True).alias("_dk"))
    flagged = (edges.join(src_ids, edges["src"] == src_ids["_s"], "left")
               .join(dst_ids, F.col("dst") == dst_ids["_d"], "left")
               .withColumn("reason",
                           F.when(F.col("_sk").isNull() | F.col("_dk").isNull(), "unknown_stop")
                           .when(F.col("src") == F.col("dst"), "self_loop"))
               .drop("_s", "_sk", "_d", "_dk"))
    good = flagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = flagged.filter(F.col("reason").isNotNull())
    canon = (good.select("layer", F.least("src", "dst").alias("a"),
                         F.greatest("src", "dst").alias("b"), "weight")
             .groupBy("layer", "a", "b").agg(F.max("weight").alias("weight")))
    return canon, quarantine


def layer_summary(canon: DataFrame) -> DataFrame:
    """Per layer: distinct nodes on its edges, edges and total weight."""
    ends = canon.select("layer", F.explode(F.array("a", "b")).alias("node"))
    nodes = ends.groupBy("layer").agg(F.count_distinct("node").alias("nodes"))
    sizes = canon.groupBy("layer").agg(F.count(F.lit(1)).alias("edges"),
                                       F.sum("weight").alias("total_weight"))
    return sizes.join(nodes, "layer").select(
        "layer", F.col("nodes").cast("bigint"), F.col("edges").cast("bigint"),
        F.col("total_weight").cast("bigint"))


def node_summary(canon: DataFrame) -> DataFrame:
    """Per node on an edge: distinct neighbours over all layers, summed weight, layer count."""
    both = canon.select("layer", "weight", F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
    return both.groupBy("node").agg(
        F.count_distinct("other").cast("bigint").alias("neighbours"),
        F.sum("weight").cast("bigint").alias("weight"),
        F.count_distinct("layer").cast("int").alias("layers"))


def _large_star(e: DataFrame) -> DataFrame:
    d = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = d.groupBy("u").agg(F.min("v").alias("_mv")).select(
        "u", F.least("_mv", "u").alias("m"))
    return (d.join(m, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = d.groupBy("u").agg(F.min("v").alias("_mv")).select(
        "u", F.least("_mv", "u").alias("m"))
    out = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.unionByName(m.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(``node``, ``component_id``) for every node on an edge of ``links`` (``u``, ``v``, ids in
    any order): component_id is the smallest id that can be reached, the node's own included.

    Rounds go on until the edges stay the same, however long the longest chain is; their number
    grows with the logarithm of its length. Each round is a pair of joins and aggregates, saved
    to the checkpoint folder, and a node with many neighbours is handled by joins rather than by
    collecting them."""
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.select("u", "v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
    seen = state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = state(edges)
        if now == seen:
            break
        seen = now
    # Every edge now joins a node to its component's smallest id.
    inner = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component_id"))
    return inner.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())


def connected_components(canon: DataFrame, nodes: DataFrame, node_id: str = "stop_id") -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node id in the
    component; nodes without edges are their own component."""
    labels = component_labels(canon.select(F.col("a").alias("u"), F.col("b").alias("v")))
    ids = nodes.select(F.col(node_id).alias("_id"))
    comp = ids.join(labels, F.col("_id") == F.col("node"), "left").select(
        F.col("_id").alias("node"), F.coalesce("component_id", "_id").alias("component_id"))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component_id").select("node", "component_id", "component_size")


def weighted_rank(edges: DataFrame, nodes: DataFrame, node_id: str = "stop_id", damping: float = 0.85,
                  tolerance: float = 1e-4) -> DataFrame:
    """(node, score): PageRank over undirected ``edges`` (a, b, weight), each counted both ways and by
    weight. Scores are within ``tolerance`` of their exact value, relative to it, and sum to 1.

    What nodes without edges give away follows from their number, so it needs no iteration. The rest
    is a fixed point, approached in steps that also lean on the one before (Chebyshev's method, which
    undirected graphs allow); a step costs one join and one aggregate over the edges. The last
    change, seen per unit of weight, bounds the error, and the steps go on until it is small enough."""
    both = edges.select("weight", F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                                                   F.struct(F.col("b").alias("node"), F.col("a").alias("to")))))
    links = both.groupBy("node", "to").agg(F.sum("weight").cast("double").alias("weight")).checkpoint()
    totals = links.groupBy("node").agg(F.sum("weight").alias("total"))
    ids = nodes.select(F.col(node_id).alias("node")).checkpoint()
    n, linked = ids.count(), totals.count()
    if not n:
        return ids.withColumn("score", F.lit(0.0))
    base = (1 - damping) / (n - damping * (n - linked))  # every node's share, and all that one without edges has
    links = links.join(totals, "node").withColumn("share", damping * F.col("weight") / F.col("total"))
    links = links.select("node", "to", "share").repartition("node").persist()
    whole = totals.agg(F.sum("total")).first()[0] or 1.0
    start = F.col("total") * (base * linked / (1 - damping) / whole)  # exact if nobody ever jumped
    state = totals.select("node", "total", start.alias("score"), F.lit(0.0).alias("before")).checkpoint()
    lean = 1.0
    while True:
        arrived = (state.join(links, "node").groupBy(F.col("to").alias("node"))
                   .agg((F.sum(F.col("score") * F.col("share")) + base).alias("next")))
        moved = state.join(arrived, "node").withColumn("change", F.abs(F.col("next") - F.col("score")) / F.col("total"))
        state = moved.select("node", "total", (lean * (F.col("next") - F.col("before")) + F.col("before")).alias("score"),
                             F.col("score").alias("before"), "next", "change").checkpoint()
        worst, least = state.agg(F.max("change"), F.min(F.col("next") / F.col("total"))).first()
        if worst is None or damping * worst / (1 - damping) <= tolerance * least:
            break
        lean = 1 / (1 - damping ** 2 / 2) if lean == 1.0 else 1 / (1 - damping ** 2 * lean / 4)
        state = state.drop("next", "change")
    links.unpersist()
    return ids.join(state.select("node", "next"), "node", "left").select("node", F.coalesce("next", F.lit(base)).alias("score"))


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node, hops, source) for every node of ``edges`` (a, b) that a chain of edges joins to one of
    the ``sources`` (node): the fewest edges to a source, and the smallest source that near.

    Long chains don't take long: each direction of an edge looks ahead through nodes with just one
    way on, twice as far in every round. That leaves a graph of junctions, dead ends and sources,
    with lengths. There, distances spread until none changes."""
    both = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("end")),
                                         F.struct(F.col("b").alias("node"), F.col("a").alias("end"))))).distinct().checkpoint()
    stops = sources.select("node", F.lit(True).alias("is_source"))
    plain = (both.groupBy("node").count().join(stops, "node", "left")
             .filter("count = 2 AND is_source IS NULL").select("node").checkpoint())
    passing = plain.select(F.col("node").alias("end"), F.lit(True).alias("open"))
    ahead = both.join(passing, "end", "left").select(
        "node", F.col("end").alias("first"), "end", F.col("node").alias("last"), F.lit(1).alias("length"),
        F.coalesce("open", F.lit(False)).alias("open")).checkpoint()
    reach, most = 1, plain.count()
    while reach <= most and not ahead.filter("open").isEmpty():  # what is open beyond that goes in circles
        on = ahead.select(F.col("node").alias("end"), F.col("first").alias("then"), F.col("end").alias("far"),
                          F.col("last").alias("far_last"), F.col("length").alias("more"), F.col("open").alias("far_open"))
        further = (ahead.filter("open").join(on, "end").filter("then <> last")
                   .select("node", "first", F.col("far").alias("end"), F.col("far_last").alias("last"),
                           (F.col("length") + F.col("more")).alias("length"), F.col("far_open").alias("open")))
        ahead = ahead.filter("NOT open").unionByName(further).checkpoint()
        reach *= 2
    ways = ahead.filter("NOT open").groupBy("node", "end").agg(F.min("length").alias("length")).checkpoint()
    between = ways.join(plain, "node", "left_anti")

    def spread(labels: DataFrame, over: DataFrame) -> DataFrame:
        near = over.join(labels.withColumnRenamed("node", "end"), "end").select("node", F.struct(
            (F.col("label.hops") + F.col("length")).alias("hops"), F.col("label.source").alias("source")).alias("label"))
        return labels.unionByName(near).groupBy("node").agg(F.min("label").alias("label"))

    labels = sources.select("node", F.struct(F.lit(0).alias("hops"), F.col("node").alias("source")).alias("label")).checkpoint()
    seen = None
    while True:
        now = labels.agg(F.count("*"), F.sum("label.hops"), F.sum(F.col("label.source").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, labels = now, spread(labels, between).checkpoint()
    return spread(labels, ways.join(plain, "node", "left_semi")).select("node", "label.*")
