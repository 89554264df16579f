"""The head on embeddings against the exact minimum, and category indicators whose codes differ in case."""

import numpy as np

from tessera.plans import images, products
from tessera.session import case_sensitive, source_path


def exact_head(x, y, reg=0.01):
    """Newton's method on mean cross-entropy plus reg / 2 times the squared weights."""
    classes = np.unique(y)
    k, d = len(classes), x.shape[1] + 1
    x1, hit = np.c_[x, np.ones(len(x))], (y[:, None] == classes).astype(float)
    w, ridge = np.zeros((k, d)), np.tile(np.r_[np.full(d - 1, reg), 0], k)
    for _ in range(12):
        p = np.exp(x1 @ w.T)
        p /= p.sum(axis=1, keepdims=True)
        gradient = ((p - hit).T @ x1 / len(x)).ravel() + ridge * w.ravel()
        bend = np.einsum("nk,nkl,ni,nj->kilj", p, np.eye(k) - p[:, None], x1, x1, optimize=True) / len(x)
        w -= np.linalg.lstsq(bend.reshape(k * d, k * d) + np.diag(ridge), gradient, rcond=None)[0].reshape(k, d)
    return classes, w


def test_head_reaches_the_exact_minimum(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").toPandas()
    rows = rows[rows.embedding.map(lambda v: v is not None and len(v) == 64 and np.isfinite(np.array(v, float)).all())]
    odd = [(10 ** 6, None, 1), (10 ** 6 + 5, [1.0] * 3, 1), (10 ** 6 + 1, [float("nan")] * 64, 1), (10 ** 6 + 2, [None] * 64, 1),
           (10 ** 6 + 3, [0.5] * 64, None), (10 ** 6 + 10, [0.5] * 64, None)]
    table = spark.read.parquet(f"{small}/embeddings.parquet")
    table.unionByName(spark.createDataFrame(odd, table.schema)).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in images.embedding_head_classifier(spark, str(tmp_path)).collect()}
    train = rows[(rows.vec_id % 5 != 0) & rows.label.notna()]
    classes, w = exact_head(np.stack(train.embedding).astype(float), train.label.to_numpy())
    test = rows[rows.vec_id % 5 == 0]
    assert set(got) == {*test.vec_id, 10 ** 6 + 10} and got[10 ** 6 + 10].label is None
    for i, v in zip(test.vec_id, test.embedding):
        p = np.exp(np.r_[v, 1] @ w.T)
        p /= p.sum()
        own = p[list(classes).index(got[i].predicted)]
        assert abs(own - got[i].probability) < 1e-3 and p.max() - own < 1e-3


def test_indicators_of_codes_that_differ_in_case(spark, tmp_path):
    rows = [(i, "text", c, None, None) for i, c in enumerate(["Toys", "toys", "012", "12", "toys"])]
    root = str(tmp_path)
    spark.createDataFrame(rows, "listing_id long, description string, level_1 string, level_2 string, level_3 string") \
        .write.parquet(f"{root}/product_listings.parquet")
    got = {r.listing_id: r.indicators for r in products.product_level_indicators(spark, root).collect()}
    order = ["012", "12", "Toys", "toys"]
    assert got == {r[0]: [int(r[2] == c) for c in order] for r in rows}
    with case_sensitive(spark):
        wide = spark.read.parquet(source_path(spark, root, "tables", "product_level_columns"))
        assert wide.columns == ["listing_id", *order]
        assert [r["toys"] for r in wide.orderBy("listing_id").collect()] == [0, 1, 0, 0, 1]
