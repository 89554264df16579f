import pytest
from pyspark.sql import functions as F

from tessera.plans import training, transit
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL_CASES = [(m, n, getattr(m, n.upper() + "_SQL")) for m, n in [
    (training, "training_history_report"), (training, "training_best_epoch"),
    (training, "training_model_summary"), (transit, "transit_network_load"),
    (transit, "transit_layer_summary"), (transit, "transit_node_summary"),
    (transit, "transit_components")]]


@pytest.mark.parametrize("mod,name,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, mod, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(mod, name)(spark, root), duck(root), sql)


def test_components_on_made_up_graph(spark):
    from tessera.operators.graph import canonical_edges, connected_components
    # A chain 5-1-9, a pair 3-7 stored reversed, a self-loop, a link to an unknown node 99
    # and a lone node 4.
    nodes = spark.createDataFrame([(i,) for i in (1, 3, 4, 5, 7, 9)], "stop_id long")
    edges = spark.createDataFrame(
        [(1, 5, 1, 1), (1, 1, 9, 2), (2, 7, 3, 1), (2, 3, 3, 1), (3, 9, 99, 1)],
        "layer int, src long, dst long, weight int")
    canon, quarantine = canonical_edges(edges, nodes)
    assert {r.reason for r in quarantine.collect()} == {"self_loop", "unknown_stop"}
    got = {r.node: (r.component_id, r.component_size)
           for r in connected_components(canon, nodes).collect()}
    assert got == {1: (1, 3), 5: (1, 3), 9: (1, 3), 3: (3, 2), 7: (3, 2), 4: (4, 1)}


def test_restart_keeps_latest_line(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    # Made-up log lines: epoch 2 is logged twice after a restart, epoch 3 diverges.
    rows = [(1, "m", 1, 1.0, 0.5, 0.9, 0.4, None, None, t0),
            (1, "m", 2, 0.8, 0.6, 0.7, 0.5, None, None, t0 + dt.timedelta(hours=1)),
            (1, "m", 2, 0.6, 0.7, 0.5, 0.6, None, None, t0 + dt.timedelta(hours=3)),
            (1, "m", 3, float("nan"), 0.7, float("nan"), 0.6, None, None, t0 + dt.timedelta(hours=4))]
    from tessera.sources.tables import TRAINING_HISTORY
    df = spark.createDataFrame(rows, TRAINING_HISTORY)
    lines = training.final_lines(df)
    assert lines.count() == 3
    best = training.best_epochs(lines).first()
    assert best.best_epoch == 2 and best.best_val_loss == 0.5 and best.epochs_since == 1
