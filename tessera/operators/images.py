"""Image dataset preparation over tables of files or pixel arrays: path parts, inventories,
corrupt-file quarantine, class balancing, shape checks, rescaling, bilinear resizing,
augmentation and batching. Pixel work runs as higher-order array expressions inside the JVM."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import path_parts, seeded_hash, seeded_uniform
from tessera.operators.ordering import ordered_position

# Ship this module's pixel kernels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IMAGE_EXTENSIONS = ["jpg", "jpeg", "png"]
# File signatures (hex): JPEG start and end markers, PNG start signature and IEND trailer.
JPEG_START, JPEG_END = "FFD8FF", "FFD9"
PNG_START, PNG_END = "89504E470D0A1A0A", "49454E44AE426082"
#: Images that are resampled at a time.
WARP_PIECE = 128


def with_path_parts(files: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Add split, class, file_name, extension, label (class index, alphabetical over
    ``classes``) and is_image."""
    p = files.withColumn("_pp", path_parts("path")).select("*", "_pp.*").drop("_pp")
    if classes is None:
        classes = sorted(r[0] for r in p.select("class").filter(F.col("class").isNotNull())
                         .distinct().limit(10001).collect())
        if len(classes) > 10000:
            raise ValueError("too many class folders")
    arr = F.array(*[F.lit(c) for c in classes])
    return p.withColumns({
        "label": F.when(F.array_position(arr, F.col("class")) > 0,
                        (F.array_position(arr, F.col("class")) - 1).cast("int")),
        "is_image": F.col("extension").isin(*IMAGE_EXTENSIONS)})


def inventory(files: DataFrame) -> DataFrame:
    """Files, image files and bytes per (split, class), reading only paths and lengths."""
    p = files.select("path", "length").withColumn("_pp", path_parts("path"))
    return p.groupBy(F.col("_pp.split").alias("split"), F.col("_pp.class").alias("class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("_pp.extension").isin(*IMAGE_EXTENSIONS)).cast("bigint")
        .alias("image_files"),
        F.sum("length").cast("bigint").alias("bytes"))


def _head(c: Column, n: int) -> Column:
    return F.hex(F.substring(c, 1, n))


def _tail(c: Column, n: int) -> Column:
    return F.hex(F.substring(c, -n, n))


def quarantine_check(files: DataFrame) -> DataFrame:
    """Add format ('jpeg', 'png' or null, from the content's start signature), readable and
    reason (null when readable, else the first of not_image, empty, unknown_signature,
    truncated). The format comes from content, not from the file name."""
    c = F.col("content")
    fmt = (F.when(_head(c, 3) == JPEG_START, "jpeg").when(_head(c, 8) == PNG_START, "png"))
    complete = (F.when(fmt == "jpeg", _tail(c, 2) == JPEG_END)
                .when(fmt == "png", _tail(c, 8) == PNG_END).otherwise(F.lit(False)))
    reason = (F.when(~F.col("extension").isin(*IMAGE_EXTENSIONS), "not_image")
              .when(F.col("length") == 0, "empty")
              .when(fmt.isNull(), "unknown_signature")
              .when(~complete, "truncated"))
    return files.withColumns({"format": fmt, "reason": reason}).withColumn(
        "readable", F.col("reason").isNull())


def balance_classes(df: DataFrame, key: str, label: str, within: list[str],
                    seed: int = 7) -> DataFrame:
    """Undersample every class within each ``within`` group to the size of its smallest class,
    without replacement, by a seeded hash of ``key``. Only keys are ranked; no class is
    collected into one task (ranks come from distributed running totals)."""
    counts = df.groupBy(*within, label).agg(F.count(F.lit(1)).alias("_n"))
    mins = counts.groupBy(*within).agg(F.min("_n").alias("_m"))
    ranked = ordered_position(df.withColumn("_h", seeded_hash(seed, key)), ["_h", key],
                              within + [label], out="_pos")
    return ranked.join(mins, within).filter(F.col("_pos") <= F.col("_m")).drop("_h", "_pos", "_m")


def shape_check(df: DataFrame, pixels: str = "pixels", height: int = 28, width: int = 28,
                channels: int = 1) -> DataFrame:
    """n_values, valid, reason ('missing' or 'wrong_length') and the shape when valid."""
    n = F.when(F.col(pixels).isNotNull(), F.size(pixels)).cast("int")
    valid = F.coalesce(n == height * width * channels, F.lit(False))
    reason = F.when(F.col(pixels).isNull(), "missing").when(~valid, "wrong_length")
    return df.withColumns({"n_values": n, "valid": valid, "reason": reason,
                           "height": F.when(valid, F.lit(height)),
                           "width": F.when(valid, F.lit(width)),
                           "channels": F.when(valid, F.lit(channels))})


def rescale(pixels, mode: str = "unit") -> Column:
    """x / 255 ('unit', to [0, 1]) or x / 127.5 - 1 ('signed', to [-1, 1])."""
    c = F.col(pixels) if isinstance(pixels, str) else pixels
    if mode == "unit":
        return F.transform(c, lambda x: x.cast("double") / 255.0)
    return F.transform(c, lambda x: x.cast("double") / 127.5 - 1.0)


def _axis_map(src: int, dst: int):
    """Source neighbours and weight per output index for half-pixel-centred bilinear sampling."""
    lo, hi, wt = [], [], []
    for i in range(dst):
        s = min(max((i + 0.5) * src / dst - 0.5, 0.0), src - 1.0)
        a = int(math.floor(s))
        lo.append(a)
        hi.append(min(a + 1, src - 1))
        wt.append(s - a)
    return lo, hi, wt


def _lit_array(values) -> Column:
    return F.array(*[F.lit(x) for x in values])


def resize_bilinear(pixels, src_h: int, src_w: int, dst_h: int, dst_w: int) -> Column:
    """Resize a row-major image array by bilinear interpolation, ignoring aspect ratio; no
    rounding and no smoothing."""
    c = F.col(pixels) if isinstance(pixels, str) else pixels
    ylo, yhi, yw = _axis_map(src_h, dst_h)
    xlo, xhi, xw = _axis_map(src_w, dst_w)
    YL, YH, YW, XL, XH, XW = (_lit_array(v) for v in (ylo, yhi, yw, xlo, xhi, xw))

    def px(y, x):
        return F.get(c, y * src_w + x).cast("double")

    def value(k):
        i, j = F.floor(k / dst_w).cast("int"), (k % dst_w).cast("int")
        y0, y1, wy = F.get(YL, i), F.get(YH, i), F.get(YW, i)
        x0, x1, wx = F.get(XL, j), F.get(XH, j), F.get(XW, j)
        r0 = px(y0, x0) * (1 - wy) + px(y1, x0) * wy
        r1 = px(y0, x1) * (1 - wy) + px(y1, x1) * wy
        return r0 * (1 - wx) + r1 * wx

    return F.transform(F.sequence(F.lit(0), F.lit(dst_h * dst_w - 1)), value)


def _warp_batch(pixels: pd.Series, theta: pd.Series, zoom: pd.Series, dy: pd.Series,
                dx: pd.Series, flip: pd.Series, height: int, width: int) -> pd.Series:
    """Bilinear resampling of a batch of row-major images under per-image rotation, zoom,
    shift and horizontal flip; coordinates outside the image take the nearest edge pixel."""
    n = len(pixels)
    if n == 0:
        return pd.Series([], dtype=object)
    img = np.stack([np.asarray(p, dtype=np.float64) for p in pixels]).reshape(n, height, width)
    ii, jj = np.meshgrid(np.arange(height), np.arange(width), indexing="ij")
    jj = np.where(flip.to_numpy()[:, None, None], width - 1 - jj[None], jj[None])
    cy, cx = (height - 1) / 2.0, (width - 1) / 2.0
    t, z = theta.to_numpy()[:, None, None], zoom.to_numpy()[:, None, None]
    yr = (ii[None] - cy - dy.to_numpy()[:, None, None]) / z
    xr = (jj - cx - dx.to_numpy()[:, None, None]) / z
    sy = np.cos(t) * yr - np.sin(t) * xr + cy
    sx = np.sin(t) * yr + np.cos(t) * xr + cx
    y0, x0 = np.floor(sy).astype(int), np.floor(sx).astype(int)
    wy, wx = sy - y0, sx - x0
    b = np.arange(n)[:, None, None]

    def px(y, x):
        return img[b, np.clip(y, 0, height - 1), np.clip(x, 0, width - 1)]

    top = px(y0, x0) * (1 - wx) + px(y0, x0 + 1) * wx
    bot = px(y0 + 1, x0) * (1 - wx) + px(y0 + 1, x0 + 1) * wx
    out = (top * (1 - wy) + bot * wy).reshape(n, height * width)
    return pd.Series(list(out))


def _warp_pieces(*columns: pd.Series, height: int, width: int, piece: int = WARP_PIECE) -> pd.Series:
    """``_warp_batch``, ``piece`` images at a time: its grids take many times the room of the images."""
    parts = [_warp_batch(*[c.iloc[at:at + piece] for c in columns], height, width)
             for at in range(0, max(len(columns[0]), 1), piece)]
    return pd.concat(parts, ignore_index=True)


def augment(df: DataFrame, key: str, pixels: str, height: int, width: int, copies: int = 1,
            seed: int = 0, max_rotation_deg: float = 15.0, max_zoom: float = 0.1,
            max_shift: float = 0.1, flip: bool = True) -> DataFrame:
    """Expand each image into ``copies`` random variants (plus the original as copy 0): a
    horizontal flip, a rotation, a zoom and a shift, each drawn in Spark from a seeded hash of
    (key, copy), then resampled bilinearly in Arrow batches with NumPy, edges filled by the
    nearest pixel."""
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))

    def u(tag):
        return seeded_uniform(seed, key, "copy", F.lit(tag))

    params = {
        "_t": (u(1) * 2 - 1) * math.radians(max_rotation_deg),
        "_z": 1 + (u(2) * 2 - 1) * max_zoom,
        "_dy": (u(3) * 2 - 1) * max_shift * height,
        "_dx": (u(4) * 2 - 1) * max_shift * width,
        "_f": (u(5) < 0.5) if flip else F.lit(False),
    }
    out = out.withColumns(params)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def warp(p: pd.Series, t: pd.Series, z: pd.Series, dy: pd.Series, dx: pd.Series,
             fl: pd.Series) -> pd.Series:
        return _warp_pieces(p, t, z, dy, dx, fl, height=height, width=width)

    warped = warp(F.col(pixels), F.col("_t"), F.col("_z"), F.col("_dy"), F.col("_dx"),
                  F.col("_f"))
    aug = F.when(F.col("copy") == 0, F.transform(pixels, lambda x: x.cast("double"))) \
        .otherwise(warped)
    return out.withColumn(pixels, aug).drop(*params)


def assign_batches(df: DataFrame, key: str, size: int = 32, shuffle: bool = False,
                   seed: int = 0) -> DataFrame:
    """batch_id = floor(position / size) in key order (or a seeded shuffle), with a short last
    batch; positions come from distributed running totals, not a single-task window."""
    if shuffle:
        staged = df.withColumn("_o", seeded_hash(seed, key))
        order = ["_o", key]
    else:
        staged = df.withColumn("_o", F.col(key))
        order = ["_o"]
    ranked = ordered_position(staged, order, out="_pos")
    return ranked.withColumn("batch_id", F.floor((F.col("_pos") - 1) / size).cast("bigint")) \
        .drop("_o", "_pos")
