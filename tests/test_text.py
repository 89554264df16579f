from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tessera.plans import products
from tessera.session import shared_dir
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL = {n: getattr(products, n.upper() + "_SQL") for n in [
    "product_normalized_text", "product_trigrams", "product_term_counts", "product_vocabulary",
    "product_tfidf", "product_profile", "product_rare_class_filter", "product_label_encoding",
    "product_level_pairs", "product_missing_fields"]}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(products, name)(spark, root), duck(root), SQL[name])


def test_tfidf_unit_norm(spark, small):
    t = products.product_tfidf(spark, small)
    sums = t.groupBy("listing_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def _brute_force_nb(train, test, alpha=1.0):
    import math
    from collections import Counter, defaultdict
    # train/test: lists of (id, {term: weight}, label)
    vocab = {t for _, f, _ in train for t in f}
    V = len(vocab)
    classes = sorted({c for _, _, c in train})
    prior = Counter(c for _, _, c in train)
    wct = defaultdict(float)
    wc = defaultdict(float)
    for _, f, c in train:
        for t, w in f.items():
            wct[(c, t)] += w
            wc[c] += w
    out = {}
    for i, f, _ in test:
        best = None
        for c in classes:
            s = math.log(prior[c] / len(train))
            for t, x in f.items():
                if t in vocab:
                    s += x * math.log((wct[(c, t)] + alpha) / (wc[c] + alpha * V))
            if best is None or s > best[0] + 1e-12:
                best = (s, c)
        out[i] = best[1]
    return out


def test_cascade_paths_exist_in_tree(spark, small):
    train, test, f_te, ct, cl = products._fit_fixed(spark, small)
    paths = products.cascade(test, f_te, ct, cl)
    tree = train.select("level_1", "level_2", "level_3").distinct()
    bad = paths.join(tree, (paths.pred_level_1 == tree.level_1) & (paths.pred_level_2 == tree.level_2)
                     & (paths.pred_level_3 == tree.level_3), "left_anti")
    assert bad.count() == 0


def test_product_features_leave_two_tables(spark, small):
    """Term counts, vocabulary and checkpoints don't stay on disk once the features are saved, and a
    predicted path is read from the saved classes of its levels."""
    shared = Path(shared_dir(spark).removeprefix("file:"))
    stored = lambda: {p for p in shared.rglob("*") if p.name.startswith(("table-", "scratch-", "rdd-"))}
    train, test = products.fixed_split(products.rare_class_filter(products.listings(spark, small), 2))
    before = stored()
    features, others, size = products.train_features(train, test)
    assert len(stored() - before) == 2 and size == features.select("term").distinct().count()
    paths = products.cascade(test, others, *products.fit_tree(train, features, size))
    assert "term#" not in paths._jdf.queryExecution().optimizedPlan().toString()
    assert paths.count() == test.count() > 0


def test_tfidf_deals_out_the_terms_once_by_term_and_once_by_listing(spark, small):
    """Counting listings and weighing terms share one shuffle of the terms."""
    plan = products.product_tfidf(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(term") == 1 and "Join" not in plan
