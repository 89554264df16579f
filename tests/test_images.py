import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import images as im
from tessera.plans import images
from tests.conftest import data_dir, duck
from tests.oracle import assert_same

SQL_CASES = [(n, getattr(images, n.upper() + "_SQL")) for n in [
    "image_path_parts", "image_file_inventory", "image_file_quarantine", "image_pixel_rescale",
    "image_reshape_check", "image_batches", "image_labels_decode"]]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, scale):
    root = data_dir(scale)
    assert_same(getattr(images, name)(spark, root), duck(root), sql)


def _bilinear_reference(img, out=32):
    src = img.shape[0]
    def axis(i):
        s = min(max((i + 0.5) * src / out - 0.5, 0), src - 1)
        a = int(np.floor(s))
        return a, min(a + 1, src - 1), s - a
    res = np.zeros((out, out))
    for i in range(out):
        y0, y1, wy = axis(i)
        for j in range(out):
            x0, x1, wx = axis(j)
            r0 = img[y0, x0] * (1 - wy) + img[y1, x0] * wy
            r1 = img[y0, x1] * (1 - wy) + img[y1, x1] * wy
            res[i, j] = r0 * (1 - wx) + r1 * wx
    return res.ravel()


def test_resize_matches_numpy(spark, small):
    got = images.image_resize(spark, small).limit(5).collect()
    src = {r.image_id: r.pixels for r in images.valid_images(spark, small).collect()}
    for r in got:
        want = _bilinear_reference(np.array(src[r.image_id], dtype=float).reshape(28, 28))
        assert np.allclose(np.array(r.pixels), want, atol=1e-9)


def test_class_balance_counts(spark, medium):
    kept = images.image_class_balance(spark, medium)
    chk = images.image_file_quarantine(spark, medium).filter("readable")
    want = {}
    for r in chk.groupBy("split", "class").count().collect():
        want.setdefault(r.split, []).append(r["count"])
    got = {(r.split, r["class"]): r["count"] for r in kept.groupBy("split", "class").count().collect()}
    for (split, cls), n in got.items():
        assert n == min(want[split])
    assert kept.count() == kept.select("path").distinct().count()


def test_augment_keeps_original(spark, small):
    aug = images.image_augment(spark, small)
    orig = aug.filter("copy = 0").select("image_id", "pixels")
    src = images.valid_images(spark, small).filter("split = 'train'")
    assert orig.count() == src.count() == aug.filter("copy = 1").count()
    assert all(len(r.pixels) == 784 for r in aug.limit(20).collect())


def test_dense_network_accuracy(spark, medium):
    p = images.fashion_dense_network(spark, medium)
    acc = p.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.75
    for r in p.limit(10).collect():
        assert abs(sum(r.probabilities) - 1) < 1e-6


def test_embedding_head_learns_separable_classes(spark, tmp_path):
    # Made-up embeddings: three well separated clusters in 8 dimensions.
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(3, 8)) * 4
    rows = []
    for i in range(600):
        c = i % 3
        rows.append((i, [float(v) for v in centers[c] + rng.normal(size=8)], c))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    p = images.embedding_head_classifier(spark, str(tmp_path), length=8)
    assert p.count() == 120 and p.select("vec_id").distinct().count() == 120
    acc = p.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert p.filter((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0


def test_embedding_head_rows(spark, medium):
    p = images.embedding_head_classifier(spark, medium)
    emb = spark.read.parquet(f"{medium}/embeddings.parquet").filter("embedding IS NOT NULL")
    assert p.count() == emb.filter("vec_id % 5 = 0").count()
    seen = {r[0] for r in emb.filter("vec_id % 5 <> 0").select("label").distinct().collect()}
    assert {r[0] for r in p.select("predicted").distinct().collect()} <= seen


def test_warp_identity_and_flip():
    import pandas as pd
    from tessera.operators.images import _warp_batch
    img = np.arange(16, dtype=float)
    def one(v):
        return pd.Series([v])
    same = _warp_batch(pd.Series([img]), one(0.0), one(1.0), one(0.0), one(0.0), one(False), 4, 4)
    assert np.allclose(same[0], img)
    flipped = _warp_batch(pd.Series([img]), one(0.0), one(1.0), one(0.0), one(0.0), one(True), 4, 4)
    assert np.allclose(flipped[0].reshape(4, 4), img.reshape(4, 4)[:, ::-1])


def test_warping_takes_little_more_room_than_its_images():
    """Pieces give the same pixels as one large batch, in a fraction of its memory."""
    n, side = 2000, 28
    rng = np.random.default_rng(4)
    columns = [pd.Series(list(rng.uniform(0, 255, (n, side * side)))),
               *[pd.Series(rng.uniform(a, b, n)) for a, b in ((-.2, .2), (.9, 1.1), (-3, 3), (-3, 3))], pd.Series(rng.random(n) < .5)]

    def run(work):
        tracemalloc.start()
        result = np.stack(work(*columns, height=side, width=side))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return result, peak / result.nbytes

    (whole, large), (pieces, little) = run(im._warp_batch), run(im._warp_pieces)
    assert np.array_equal(whole, pieces) and little < 4 < large
    assert len(im._warp_pieces(*[c[:0] for c in columns], height=side, width=side)) == 0
