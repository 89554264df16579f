"""Image workloads: the pet photo file set (inventory, quarantine, balancing, curation) and the
garment pixel arrays (shape checks, rescaling, resizing, augmentation, batches, a neural
classifier, batch scoring) plus a classifier head on precomputed embeddings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import argmax, decode_labels
from tessera.operators import images as im
from tessera.operators import metrics
from tessera.operators.sampling import assign_folds
from tessera.operators.scoring import batch_score, centroid_softmax
from tessera.session import source_path, spread, write_table
from tessera.sources.files import write_dataset
from tessera.sources.tables import read_table

# Pet classes, indexed alphabetically: cat 0, dog 1.
PET_CLASSES = ["cat", "dog"]
# Garment class names by label 0..9.
GARMENT_NAMES = ["T-shirt/top", "Trouser", "Pullover", "Dress", "Coat", "Sandal", "Shirt",
                 "Sneaker", "Bag", "Ankle boot"]
SIDE = 28
EMBEDDING_LENGTH = 64
BALANCE_SEED = 17


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_pixels")


def image_path_parts(spark, root):
    """Split, class, file name, lower-case extension and class index of every file path."""
    p = im.with_path_parts(files(spark, root).select("path"), PET_CLASSES)
    return p.select("path", "split", "class", "file_name", "extension", "label", "is_image")


def image_file_inventory(spark, root):
    """Files, image files and bytes per split and class; file contents are never read."""
    return im.inventory(files(spark, root))


def photo_verdicts(spark, root, job: str) -> DataFrame:
    """Readable or not, with a reason, for every file. Photo bytes are read here only: the verdicts
    are written as a small table of ``job``, and the unreadable files as its quarantine list."""
    checked = im.quarantine_check(im.with_path_parts(files(spark, root), PET_CLASSES))
    verdicts = write_table(checked.select("path", "split", "class", "label", "format", "readable", "reason"),
                           source_path(spark, root, "tables", f"{job}_verdicts"))
    write_table(verdicts.filter(~F.col("readable")).drop("label"),
                source_path(spark, root, "tables", f"{job}_quarantine"))
    return verdicts


def image_file_quarantine(spark, root):
    """Readable or not, with a reason, for every file; writes the quarantine list and leaves
    the source files untouched."""
    return photo_verdicts(spark, root, "pets").drop("label")


def balanced_photos(spark, root, job: str) -> DataFrame:
    readable = photo_verdicts(spark, root, job).filter("readable").select("path", "split", "class", "label")
    return im.balance_classes(readable, "path", "class", ["split"], seed=BALANCE_SEED)


def image_class_balance(spark, root):
    """Readable photos undersampled so every class in a split matches the smallest one."""
    return balanced_photos(spark, root, "pets_balance").select("path", "split", "class")


def pets_dataset_curation(spark, root):
    """End-to-end photo job: check files and list the unreadable ones with a reason, balance
    classes per split, join the file payload last and write the curated set laid out by split and
    class (a rerun replaces it)."""
    payload = files(spark, root).select("path", "length", "content")
    curated = balanced_photos(spark, root, "pets_curation").join(payload, "path")
    path = source_path(spark, root, "datasets", "pets_curated")
    write_dataset(curated.select("path", "split", "class", "label", "length", "content"), path,
                  ["split", "class"])
    return spark.read.parquet(path).select("path", "split", "label", "length", "content")


def image_pixel_rescale(spark, root):
    """Pixel values scaled once to [0, 1] and to [-1, 1]."""
    df = pixels(spark, root).filter(F.col("pixels").isNotNull())
    return df.select("image_id", im.rescale("pixels", "unit").alias("unit"),
                     im.rescale("pixels", "signed").alias("signed"))


def image_reshape_check(spark, root):
    """Shape check of every pixel array; writes the invalid ones with their reason."""
    chk = im.shape_check(pixels(spark, root)).select(
        "image_id", "n_values", "valid", "reason", "height", "width", "channels")
    write_table(chk.filter(~F.col("valid")), source_path(spark, root, "tables", "pixels_quarantine"))
    return chk


def valid_images(spark, root) -> DataFrame:
    df = pixels(spark, root)
    valid = df.filter(F.col("pixels").isNotNull() & (F.size("pixels") == SIDE * SIDE))
    return spread(valid, "image_id")


def image_resize(spark, root):
    """Valid images resized from 28 x 28 to 32 x 32, bilinear."""
    return valid_images(spark, root).select(
        "image_id", im.resize_bilinear("pixels", SIDE, SIDE, 32, 32).alias("pixels"))


def image_augment(spark, root):
    """Training images plus one random variant each (flip, rotation up to 15 degrees, zoom and
    shift up to 10%, nearest-pixel edges)."""
    train = valid_images(spark, root).filter(F.col("split") == "train")
    out = im.augment(train, "image_id", "pixels", SIDE, SIDE, copies=1, seed=3)
    return out.select("image_id", "copy", "label", "pixels")


def image_batches(spark, root):
    """Valid training images in image_id order, in batches of 32."""
    train = valid_images(spark, root).filter(F.col("split") == "train").select("image_id")
    return im.assign_batches(train, "image_id", 32).select("image_id", "batch_id")


def image_labels_decode(spark, root):
    """Class name of every garment label."""
    return pixels(spark, root).select("image_id", "label",
                                      decode_labels("label", GARMENT_NAMES).alias("label_name"))


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(im.rescale("pixels", "unit")))


def train_dense_network(train: DataFrame, hidden: int = 64, max_iter: int = 200, seed: int = 5):
    """A feed-forward network (one sigmoid hidden layer, softmax output) on rescaled pixels."""
    mlp = MultilayerPerceptronClassifier(layers=[SIDE * SIDE, hidden, 10], maxIter=max_iter,
                                         seed=seed, labelCol="label", featuresCol="features")
    return mlp.fit(train)


def dense_network_predictions(spark, root, save: bool = False) -> DataFrame:
    valid = _features(valid_images(spark, root))
    train = valid.filter(F.col("split") == "train").checkpoint()
    model = train_dense_network(train)
    if save:
        model.write().overwrite().save(source_path(spark, root, "models", "fashion_dense_network"))
    scored = model.transform(valid.filter(F.col("split") == "test"))
    probs = vector_to_array("probability")
    return scored.select("image_id", "label", argmax(probs).alias("predicted"),
                         probs.alias("probabilities"))


def fashion_dense_network(spark, root):
    """Neural classifier on flattened rescaled training images, scored on the valid test set."""
    return dense_network_predictions(spark, root)


def fashion_cross_validation(spark, root, folds: int = 5, seed: int = 29):
    """Cross-validated accuracy of the garment network on the training images. Every fold trains a new
    network on the others; the folds run side by side."""
    images = valid_images(spark, root).filter(F.col("split") == "train").select("image_id", "label", "pixels")
    images = _features(assign_folds(images, "image_id", folds, seed)).select("image_id", "label", "features", "fold").checkpoint()

    def run(fold: int) -> tuple:
        scored = train_dense_network(images.filter(F.col("fold") != fold)).transform(images.filter(F.col("fold") == fold))
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        return fold, *scored.agg(F.count("*"), right).first()

    with ThreadPoolExecutor(folds) as pool:
        rows = list(pool.map(run, range(folds)))
    accuracies = [r[2] for r in rows]
    summary = float(np.mean(accuracies)), float(np.std(accuracies))
    return spark.createDataFrame([(*r, *summary) for r in rows],
                                 "fold int, images long, accuracy double, mean_accuracy double, std_accuracy double")


def fashion_image_classifier(spark, root):
    """End-to-end garment job: quarantine wrong shapes, rescale once, train, save the model,
    write test predictions and report per-class precision, recall and F1."""
    chk = im.shape_check(pixels(spark, root))
    write_table(chk.filter(~F.col("valid")).select("image_id", "n_values", "reason"),
                source_path(spark, root, "tables", "fashion_quarantine"))
    preds = write_table(dense_network_predictions(spark, root, save=True),
                        source_path(spark, root, "tables", "fashion_test_predictions"))
    cm = metrics.confusion_counts(preds.withColumnRenamed("label", "actual")
                                  .withColumn("m", F.lit(1)), ["m"])
    labels = spark.range(10).select(F.col("id").cast("int").alias("cls"), F.lit(1).alias("m"))
    cm_full = (labels.select("m", F.col("cls").alias("actual"))
               .join(labels.select("m", F.col("cls").alias("predicted")), "m")
               .join(cm, ["m", "actual", "predicted"], "left")
               .withColumn("n", F.coalesce("n", F.lit(0))))
    pc = metrics.per_class(cm_full, ["m"])
    return pc.select(F.col("cls").alias("label"),
                     decode_labels("cls", GARMENT_NAMES).alias("label_name"),
                     "support", "precision", "recall", "f1")


def class_centroids(train: DataFrame) -> np.ndarray:
    """Mean rescaled image per label (a bounded 10 x 784 summary, aggregated map-side)."""
    rows = (train.withColumn("v", array_to_vector(im.rescale("pixels", "unit")))
            .groupBy("label").agg(Summarizer.mean(F.col("v")).alias("c")).collect())
    cent = np.zeros((10, SIDE * SIDE))
    for r in rows:
        if 0 <= r.label < 10:
            cent[r.label] = r.c.toArray()
    return cent


def image_batch_scoring(spark, root):
    """Score every valid image in Arrow batches with a model fitted on the training split (a
    nearest-centroid softmax), returning class probabilities and the chosen class."""
    valid = valid_images(spark, root)
    cent = class_centroids(valid.filter(F.col("split") == "train"))
    scores = batch_score(im.rescale("pixels", "unit"),
                         lambda: centroid_softmax(cent, temperature=4.0), SIDE * SIDE)
    return valid.select("image_id", "split", "label", scores.alias("s")).select(
        "image_id", "split", "label", "s.probabilities", "s.predicted")


def embedding_head_classifier(spark, root, reg: float = 0.01, mixing: float = 0.0, length: int = EMBEDDING_LENGTH):
    """Regularised multinomial logistic head on precomputed embeddings, as stored: vectors with a
    missing or non-finite value, or of another ``length``, take no part, and training leaves out rows
    without a label. A fifth is held out and scored."""
    usable = (F.size("embedding") == length) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    emb = (read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull() & usable)
           .withColumn("features", array_to_vector("embedding"))
           .withColumn("test", F.pmod("vec_id", F.lit(5)) == 0))
    # Features keep their scale, so that the penalty falls on the weights of the stored values.
    model = LogisticRegression(regParam=reg, elasticNetParam=mixing, family="multinomial", standardization=False,
                               maxIter=1000, tol=1e-9, featuresCol="features", labelCol="label").fit(
        emb.filter(~F.col("test") & F.col("label").isNotNull()))
    scored = model.transform(emb.filter("test"))
    probs = vector_to_array("probability")
    return scored.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                         F.array_max(probs).alias("probability"))


# Reference SQL (DuckDB dialect).

_PARTS = """
(SELECT *, split_part(path, '/', -3) AS split, split_part(path, '/', -2) AS class,
        split_part(path, '/', -1) AS file_name,
        CASE WHEN strpos(split_part(path, '/', -1), '.') > 0
             THEN lower(split_part(split_part(path, '/', -1), '.', -1)) ELSE '' END AS extension
 FROM image_files)
"""

IMAGE_PATH_PARTS_SQL = f"""
SELECT path, split, class, file_name, extension,
       CAST(CASE class WHEN 'cat' THEN 0 WHEN 'dog' THEN 1 END AS INTEGER) AS label,
       extension IN ('jpg', 'jpeg', 'png') AS is_image
FROM {_PARTS}
"""

IMAGE_FILE_INVENTORY_SQL = f"""
SELECT split, class, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE extension IN ('jpg', 'jpeg', 'png')) AS image_files,
       CAST(SUM(length) AS BIGINT) AS bytes
FROM {_PARTS} GROUP BY split, class
"""

IMAGE_FILE_QUARANTINE_SQL = f"""
WITH p AS (SELECT *, hex(content) AS h FROM {_PARTS}),
f AS (SELECT *, CASE WHEN starts_with(h, 'FFD8FF') THEN 'jpeg'
                     WHEN starts_with(h, '89504E470D0A1A0A') THEN 'png' END AS format FROM p),
r AS (SELECT *, CASE WHEN extension NOT IN ('jpg', 'jpeg', 'png') THEN 'not_image'
                     WHEN length = 0 THEN 'empty'
                     WHEN format IS NULL THEN 'unknown_signature'
                     WHEN format = 'jpeg' AND NOT ends_with(h, 'FFD9') THEN 'truncated'
                     WHEN format = 'png' AND NOT ends_with(h, '49454E44AE426082') THEN 'truncated'
                END AS reason FROM f)
SELECT path, split, class, format, reason IS NULL AS readable, reason FROM r
"""

IMAGE_PIXEL_RESCALE_SQL = """
SELECT image_id, list_transform(pixels, lambda x: x / 255.0) AS unit,
       list_transform(pixels, lambda x: x / 127.5 - 1) AS signed
FROM image_pixels WHERE pixels IS NOT NULL
"""

IMAGE_RESHAPE_CHECK_SQL = """
SELECT image_id, CAST(len(pixels) AS INTEGER) AS n_values, COALESCE(len(pixels) = 784, false) AS valid,
       CASE WHEN pixels IS NULL THEN 'missing' WHEN len(pixels) <> 784 THEN 'wrong_length' END AS reason,
       CASE WHEN len(pixels) = 784 THEN 28 END AS height, CASE WHEN len(pixels) = 784 THEN 28 END AS width,
       CASE WHEN len(pixels) = 784 THEN 1 END AS channels
FROM image_pixels
"""

IMAGE_BATCHES_SQL = """
SELECT image_id, CAST((ROW_NUMBER() OVER (ORDER BY image_id) - 1) // 32 AS BIGINT) AS batch_id
FROM image_pixels WHERE split = 'train' AND pixels IS NOT NULL AND len(pixels) = 784
"""

IMAGE_LABELS_DECODE_SQL = """
SELECT image_id, label,
       list_extract(['T-shirt/top', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt',
                     'Sneaker', 'Bag', 'Ankle boot'], label + 1) AS label_name
FROM image_pixels
"""
