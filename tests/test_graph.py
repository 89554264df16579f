"""Stop ranks against the exact solution and distances against breadth-first search."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from tessera.operators.graph import nearest_source, weighted_rank
from tessera.plans import transit


def exact_rank(nodes, edges, damping=0.85):
    at = {v: i for i, v in enumerate(nodes)}
    m, n = np.zeros((len(nodes), len(nodes))), len(nodes)
    for a, b, w in edges:
        m[at[a], at[b]] += w
        m[at[b], at[a]] += w
    total = m.sum(axis=0)
    m = np.where(total > 0, m / np.where(total > 0, total, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))


def searched(edges, sources):
    near = defaultdict(set)
    for a, b, *_ in edges:
        near[a].add(b)
        near[b].add(a)
    found, queue = {s: (0, s) for s in sources}, deque(sorted(sources))
    while queue:
        v = queue.popleft()
        for u in near[v]:
            label = (found[v][0] + 1, found[v][1])
            if label < found.get(u, (10 ** 9, 0)):
                found[u] = label
                queue.append(u)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_is_the_exact_solution(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(40))
    edges = [(a, b, rng.randint(1, 3)) for a in range(30) for b in range(a + 1, 30) if rng.random() < .06] + [(0, 31, 2), (31, 32, 1)]
    edges += edges[:5]  # the same pair in another layer
    got = weighted_rank(spark.createDataFrame(edges, "a long, b long, weight int"), spark.createDataFrame([(v,) for v in nodes], "stop_id long"))
    got = {r.node: r.score for r in got.collect()}
    want = exact_rank(nodes, edges)
    assert len(got) == 40 and sum(got.values()) == pytest.approx(1, abs=1e-4)
    assert all(got[v] == pytest.approx(want[v], rel=1e-4) for v in nodes)


def test_rank_without_edges_or_nodes(spark):
    none = spark.createDataFrame([], "a long, b long, weight int")
    nodes = spark.createDataFrame([(1,), (2,)], "stop_id long")
    assert [r.score for r in weighted_rank(none, nodes).collect()] == pytest.approx([.5, .5])
    assert weighted_rank(none, nodes.limit(0)).collect() == []


def test_distances_match_a_search(spark):
    rng = random.Random(7)
    edges = [(a, b) for a in range(120) for b in range(a + 1, 120) if rng.random() < .012]
    edges += [(1000 + i, 1001 + i) for i in range(700)] + [(1350, 5)]  # a long chain with one way in
    edges += [(3000 + i, 3000 + (i + 1) % 9) for i in range(9)]  # a circle without a source
    edges += [(4000 + i, 4000 + (i + 1) % 9) for i in range(9)]  # and one with a source
    edges += [(5000, 5001), (5001, 5002), (5002, 5003), (5000, 5003)]
    sources = [3, 44, 90, 1700, 4004, 5000, 5002]
    got = nearest_source(spark.createDataFrame(edges, "a long, b long"), spark.createDataFrame([(s,) for s in sources], "node long"))
    assert {r.node: (r.hops, r.source) for r in got.collect()} == searched(edges, sources)


def test_transit_jobs(spark, small):
    _, canon, _ = transit.network(spark, small)
    links = [tuple(r) for r in canon.select("a", "b", "weight", "layer").collect()]
    stops = [r.stop_id for r in spark.read.parquet(f"{small}/transit_stops.parquet").collect()]
    ranks = {r.stop_id: r.score for r in transit.transit_stop_rank(spark, small).collect()}
    want = exact_rank(stops, [x[:3] for x in links])
    assert all(ranks[s] == pytest.approx(w, rel=1e-3) for s, w in zip(stops, want))
    layers = defaultdict(set)
    for a, b, _, layer in links:
        layers[a].add(layer)
        layers[b].add(layer)
    near = searched(links, [s for s in layers if len(layers[s]) > 1])
    got = {r.stop_id: (r.hops, r.interchange_id) for r in transit.transit_interchange_distance(spark, small).collect()}
    assert got == {s: near.get(s, (None, None)) for s in stops}
