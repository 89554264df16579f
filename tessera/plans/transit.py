"""Transit network workload: load the multiplex network into one clean undirected edge table
summarise layers, stops and connected components, rank the stops and find the nearest interchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.session import source_path, write_table
from tessera.sources.tables import read_table

# Layer labels by layer id.
LAYER_LABELS = {1: "underground", 2: "overground", 3: "light rail"}


def network(spark: SparkSession, root: str):
    stops = read_table(spark, root, "transit_stops")
    edges = read_table(spark, root, "transit_edges")
    canon, quarantine = graph.canonical_edges(edges, stops)
    return stops, canon, quarantine


def layer_label(col="layer"):
    m = F.create_map(*[x for k, v in LAYER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return m[F.col(col)]


def transit_network_load(spark: SparkSession, root: str) -> DataFrame:
    """Canonical undirected edges with layer labels; writes the edge table and the quarantine
    list of self-loops and links to unknown stops."""
    _, canon, quarantine = network(spark, root)
    write_table(quarantine, source_path(spark, root, "tables", "transit_quarantine"))
    out = canon.select("layer", layer_label().alias("layer_label"), "a", "b", "weight")
    return write_table(out, source_path(spark, root, "tables", "transit_edges"))


def transit_layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, links and total weight per layer."""
    _, canon, _ = network(spark, root)
    s = graph.layer_summary(canon)
    return s.select("layer", layer_label().alias("layer_label"), "nodes", "edges", "total_weight")


def transit_node_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct neighbours, summed weight and layers per stop."""
    stops, canon, _ = network(spark, root)
    ns = graph.node_summary(canon)
    return ns.join(stops.select(F.col("stop_id").alias("node"), "stop_label"), "node").select(
        F.col("node").alias("stop_id"), "stop_label", "neighbours", "weight", "layers")


def transit_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components over all layers, labelled by their smallest stop id."""
    stops, canon, _ = network(spark, root)
    cc = graph.connected_components(canon, stops)
    return cc.select(F.col("node").alias("stop_id"), "component_id", "component_size")


def transit_stop_rank(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every stop in the network: PageRank over all layers, weighted by link."""
    stops, canon, _ = network(spark, root)
    return graph.weighted_rank(canon, stops).withColumnRenamed("node", "stop_id")


def transit_interchange_distance(spark: SparkSession, root: str) -> DataFrame:
    """For every stop, the fewest links to a stop with links in several layers, and which one it is;
    both null if none can be reached."""
    stops, canon, _ = network(spark, root)
    canon = canon.checkpoint()
    changes = graph.node_summary(canon).filter("layers > 1").select("node")
    near = graph.nearest_source(canon, changes)
    return (stops.join(near, stops["stop_id"] == near["node"], "left")
            .select("stop_id", "hops", F.col("source").alias("interchange_id")))


# Reference SQL (DuckDB dialect).

_CANON = """
(SELECT layer, LEAST(src, dst) AS a, GREATEST(src, dst) AS b, MAX(weight) AS weight
 FROM transit_edges
 WHERE src <> dst AND src IN (SELECT stop_id FROM transit_stops)
   AND dst IN (SELECT stop_id FROM transit_stops)
 GROUP BY ALL)
"""
_LABEL = ("CASE layer WHEN 1 THEN 'underground' WHEN 2 THEN 'overground' "
          "WHEN 3 THEN 'light rail' END")

TRANSIT_NETWORK_LOAD_SQL = f"SELECT layer, {_LABEL} AS layer_label, a, b, weight FROM {_CANON}"

TRANSIT_LAYER_SUMMARY_SQL = f"""
WITH c AS {_CANON},
n AS (SELECT layer, COUNT(DISTINCT x) AS nodes FROM
      (SELECT layer, a AS x FROM c UNION ALL SELECT layer, b FROM c) GROUP BY layer)
SELECT layer, {_LABEL} AS layer_label, n.nodes, COUNT(*) AS edges,
       CAST(SUM(weight) AS BIGINT) AS total_weight
FROM c JOIN n USING (layer) GROUP BY layer, n.nodes
"""

TRANSIT_NODE_SUMMARY_SQL = f"""
WITH c AS {_CANON},
e AS (SELECT a AS node, b AS other, layer, weight FROM c
      UNION ALL SELECT b, a, layer, weight FROM c)
SELECT node AS stop_id, s.stop_label, COUNT(DISTINCT other) AS neighbours,
       CAST(SUM(weight) AS BIGINT) AS weight, CAST(COUNT(DISTINCT layer) AS INTEGER) AS layers
FROM e JOIN transit_stops s ON s.stop_id = e.node GROUP BY node, s.stop_label
"""

TRANSIT_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS {_CANON},
e AS (SELECT a AS x, b AS y FROM c UNION SELECT b, a FROM c),
reach(node, r) AS (
  SELECT stop_id, stop_id FROM transit_stops
  UNION
  SELECT reach.node, e.y FROM reach JOIN e ON e.x = reach.r),
comp AS (SELECT node, MIN(r) AS component_id FROM reach GROUP BY node)
SELECT node AS stop_id, component_id,
       COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
