"""Scalar Column functions used across the jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "remove_literal", "normalize_text", "power_feature", "percent", "euclidean",
    "manhattan", "argmax", "threshold", "seeded_hash", "seeded_uniform", "gaussian_noise",
    "path_parts", "decode_labels", "safe_divide",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_literal(c, text: str) -> Column:
    """Delete every occurrence of a literal substring (e.g. commas)."""
    return F.replace(col_of(c), F.lit(text), F.lit(""))


def normalize_text(c) -> Column:
    """Delete every character that is not a Unicode letter, Unicode digit or white space (no
    space is left in its place), then lower-case. Accented letters and digits stay."""
    return F.lower(F.regexp_replace(col_of(c), r"[^\p{L}\p{Nd}\s\p{Z}]", ""))


def power_feature(c, p: float = 2) -> Column:
    """Polynomial term, e.g. age squared."""
    return F.pow(col_of(c).cast("double"), F.lit(float(p)))


def safe_divide(n, d) -> Column:
    """n / d as a double, null when d is 0 or null (never an ANSI error)."""
    return F.try_divide(col_of(n).cast("double"), col_of(d).cast("double"))


def percent(n, total, digits: int | None = 2, half_even: bool = False) -> Column:
    """100 * n / total for whole counts, rounded half-up (or half-even) to ``digits``; unrounded
    when None. The rounded form uses whole-number division and looks at the remainder, so each
    share is rounded once and ties (351 of 4,000 is 8.775) are seen exactly."""
    if digits is None:
        return F.lit(100.0) * safe_divide(n, total)
    whole = F.nullif(col_of(total).cast("long"), F.lit(0))
    scaled = col_of(n).cast("long") * (100 * 10 ** digits)
    down = F.call_function("div", scaled, whole)
    twice = 2 * (scaled - down * whole)
    up = (twice > whole) | ((twice == whole) & (F.lit(not half_even) | (down % 2 == 1)))
    return (down + up.cast("long")).cast("double") / F.lit(float(10 ** digits))


def _pairwise(a, b) -> Column:
    return F.zip_with(col_of(a), col_of(b), lambda x, y: (x.cast("double") - y.cast("double")))


def euclidean(a, b) -> Column:
    """L2 distance between two numeric arrays of equal length."""
    diffs = _pairwise(a, b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d))


def manhattan(a, b) -> Column:
    """L1 distance; arrays of unequal length raise an error."""
    a, b = col_of(a), col_of(b)
    total = F.aggregate(_pairwise(a, b), F.lit(0.0), lambda acc, d: acc + F.abs(d))
    return F.when(F.size(a) == F.size(b), total).otherwise(
        F.raise_error(F.lit("manhattan: arrays differ in length")))


def argmax(c) -> Column:
    """Zero-based position of the first maximum of an array (null for an empty array)."""
    c = col_of(c)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def threshold(c, t: float = 0.5) -> Column:
    """1 when the score is strictly above ``t``, else 0."""
    return (col_of(c) > F.lit(t)).cast("int")


def seeded_hash(seed: int, *keys) -> Column:
    """A 64-bit hash of the seed and the row key: a repeatable shuffle order that depends only
    on the seed and the key, never on partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(k) for k in keys])


def seeded_uniform(seed: int, *keys) -> Column:
    """A uniform draw in (0, 1) from the seed and the row key."""
    h = F.pmod(seeded_hash(seed, *keys), F.lit(1 << 53)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 53))


def gaussian_noise(values, key, sigma: float = 0.5, seed: int = 0) -> Column:
    """Add independent N(0, sigma^2) noise to every element of a numeric array, drawn by
    Box-Muller from hashes of (seed, key, position), so the noise repeats across runs."""
    arr = col_of(values)

    def noisy(x, i):
        u1 = (F.pmod(F.xxhash64(F.lit(int(seed)), col_of(key), i, F.lit(1)), F.lit(1 << 53))
              .cast("double") + 0.5) / float(1 << 53)
        u2 = (F.pmod(F.xxhash64(F.lit(int(seed)), col_of(key), i, F.lit(2)), F.lit(1 << 53))
              .cast("double") + 0.5) / float(1 << 53)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return x.cast("double") + F.lit(float(sigma)) * z

    return F.transform(arr, noisy)


def path_parts(c) -> Column:
    """Split ``.../split/class/file.ext`` into a struct of split, class, file_name and the
    lower-cased extension ('' when the file name has no dot)."""
    c = col_of(c)
    segs = F.split(c, "/")
    n = F.size(segs)
    file_name = F.element_at(segs, -1)
    ext = F.when(F.instr(file_name, ".") > 0,
                 F.lower(F.element_at(F.split(file_name, r"\."), -1))).otherwise(F.lit(""))
    return F.struct(
        F.when(n >= 3, F.element_at(segs, -3)).alias("split"),
        F.when(n >= 2, F.element_at(segs, -2)).alias("class"),
        file_name.alias("file_name"),
        ext.alias("extension"))


def decode_labels(c, names: list[str]) -> Column:
    """Class index to name from a list; an index outside the list gives null."""
    return F.get(F.array(*[F.lit(n) for n in names]), col_of(c))
