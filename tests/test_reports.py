"""Reports of whole jobs against figures worked out again from their parts."""

import numpy as np
import pytest

from tessera.plans import images, products, wine
from tessera.session import source_path

LEVELS = ["level_1", "level_2", "level_3"]


def test_hierarchy_accuracy_and_models(spark, small):
    report = products.product_hierarchy_accuracy(spark, small).collect()
    actual = {r.listing_id: r for r in products.product_rare_class_filter(spark, small).collect()}
    paths = products.product_hierarchy_predict(spark, small).collect()
    assert {r.listing_id for r in paths} == {i for i in actual if i % 5 == 0}
    for depth in (1, 2, 3):
        right = [all(p[f"pred_{c}"] == actual[p.listing_id][c] for c in LEVELS[:depth]) for p in paths]
        row, = [r for r in report if r.parent is None and r.level == depth]
        assert row.n == len(paths) and row.accuracy == pytest.approx(np.mean(right))
    for r in report:
        if r.parent is not None:
            own = [p for p in paths if "/".join(actual[p.listing_id][c] for c in LEVELS[:r.level - 1]) == r.parent]
            assert r.n == len(own)

    train = [r for i, r in actual.items() if i % 5]
    models = products.product_hierarchy_models(spark, small).filter("term IS NULL").collect()
    for m in models:
        siblings = [r for r in train if "/".join(r[c] for c in LEVELS[:m.level - 1]) == m.parent]
        share = np.mean([r[LEVELS[m.level - 1]] == m["class"] for r in siblings])
        assert np.exp(m.log_prior) == pytest.approx(share)
    assert {m["class"] for m in models if m.level == 1} == {r.level_1 for r in train}


def test_category_cascade_reports_its_written_paths(spark, small):
    report = {r.level: r for r in products.product_category_cascade(spark, small).collect()}
    actual = {r.listing_id: r for r in products.product_rare_class_filter(spark, small).collect()}
    paths = spark.read.parquet(source_path(spark, small, "tables", "product_predicted_paths")).collect()
    for depth in (1, 2, 3):
        right = [all(p[f"pred_{c}"] == actual[p.listing_id][c] for c in LEVELS[:depth]) for p in paths]
        assert report[depth].n == len(paths) and report[depth].accuracy == pytest.approx(np.mean(right))


def test_batch_scoring_picks_the_nearest_class(spark, small):
    valid = {r.image_id: np.array(r.pixels) / 255 for r in images.valid_images(spark, small).collect()}
    scored = images.image_batch_scoring(spark, small).collect()
    assert {r.image_id for r in scored} == set(valid)
    train = {}
    for r in scored:
        if r.split == "train":
            train.setdefault(r.label, []).append(valid[r.image_id])
    centres = {c: np.mean(v, axis=0) for c, v in train.items()}
    for r in scored:
        apart = {c: np.linalg.norm(valid[r.image_id] - m) for c, m in centres.items()}
        assert apart[r.predicted] == pytest.approx(min(apart.values()), abs=1e-4)
        assert sum(r.probabilities) == pytest.approx(1, abs=1e-4) and np.argmax(r.probabilities) == r.predicted


def test_garment_report_follows_its_written_predictions(spark, small):
    report = {r.label: r for r in images.fashion_image_classifier(spark, small).collect()}
    rows = spark.read.parquet(source_path(spark, small, "tables", "fashion_test_predictions")).select("label", "predicted").collect()
    assert set(report) == set(range(10)) and rows
    for c, r in report.items():
        hit = sum(x.label == x.predicted == c for x in rows)
        called, support = sum(x.predicted == c for x in rows), sum(x.label == c for x in rows)
        assert (r.support, r.precision, r.recall) == (support, pytest.approx(hit / called if called else 0), pytest.approx(hit / support if support else 0))


def test_garment_cross_validation(spark, small):
    rows = sorted(images.fashion_cross_validation(spark, small).collect())
    n = images.valid_images(spark, small).filter("split = 'train'").count()
    assert [(r.fold, r.images) for r in rows] == [(f, n // 5 + (f < n % 5)) for f in range(5)]
    accuracies = [r.accuracy for r in rows]
    assert all(r.mean_accuracy == pytest.approx(np.mean(accuracies)) and r.std_accuracy == pytest.approx(np.std(accuracies)) for r in rows)


def test_noise_report_holds_the_clean_run(spark, small):
    rows = wine.wine_noise_robustness(spark, small).collect()
    clean = {r.fold: (r.best_metric, r.best_k, r.accuracy) for r in wine.wine_nested_cv(spark, small).collect()}
    assert {r.fold: (r.best_metric, r.best_k, r.accuracy) for r in rows if r.variant == "clean"} == clean
    for name in ("clean", "noisy"):
        own = [r for r in rows if r.variant == name]
        assert len(own) == 5 and all(r.mean_accuracy == pytest.approx(np.mean([x.accuracy for x in own])) for r in own)
    noisy = wine.complete(wine.samples(spark, small)).withColumn("noise", wine.gaussian_noise("features", "sample_id", .5, wine.SEED))
    apart = np.concatenate([np.subtract(r.noise, r.features) for r in noisy.collect()])
    assert abs(apart.mean()) < .1 and apart.std() == pytest.approx(.5, abs=.05) and len(np.unique(apart.round(9))) > .99 * len(apart)
