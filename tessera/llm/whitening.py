"""Whiten embeddings along their principal components, computed exactly.

Vectors become integers first, so their scatter matrix is a matrix of exact integers, whatever
the order in which Spark adds it up. Its characteristic polynomial is taken modulo many primes,
each by Hessenberg reduction in a Spark task, and put together by Chinese remaindering. All roots
of that polynomial are real, so sign changes count them: the largest are isolated and refined to
far more digits than a double holds, also where they lie close together. Inverse iteration near a
root then gives the component, as the vector that the shifted matrix almost sends to zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes floor(STEPS * c).
STEPS = 256
COMPONENTS = 4
#: Bits to which roots are known, relative to their size, and digits kept in inverse iteration.
ROOT_BITS, DIGITS = 200, 120
#: Sums of integers of any size are added up in Spark as so many digits of 32 bits.
LIMBS = 7
PRIMES_A_TASK = 16
LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: ``n`` distinct integer vectors with the given ``sums`` per
    dimension, the ``roots`` of their scatter matrix n * sum(x x') - S S' in falling order, one
    row of ``components`` for each, the share of the variance that each explains, and the largest
    entry by which the covariance of the whitened fit vectors misses the identity."""
    n: int
    sums: tuple[int, ...]
    roots: tuple[float, ...]
    components: np.ndarray
    explained: tuple[float, ...]
    identity_error: float


def integer_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors as integers. Null vectors, vectors of
    another length and those with a null or non-finite entry are not usable. Entries beyond the
    range of a long take its nearest end."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    flat = column.filter(pa.array(lengths == width)).flatten()
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    usable = lengths == width
    usable[usable] = finite
    steps = np.floor(values[finite] * STEPS)
    with np.errstate(invalid="ignore"):
        x = steps.astype(np.int64)
    return usable, np.where(steps >= 2.0 ** 63, LONG.max, np.where(steps <= -2.0 ** 63, LONG.min, x))


def packed(x: np.ndarray) -> Iterator[bytes]:
    """Each vector as bytes, in the narrowest integers that hold it. Equal vectors give equal
    bytes and different ones different bytes."""
    low, high = x.min(axis=1, initial=0), x.max(axis=1, initial=0)
    for row, a, b in zip(x, low, high):
        size = next(s for s in (1, 2, 4, 8) if -1 << 8 * s - 1 <= a and b < 1 << 8 * s - 1)
        yield bytes([size]) + row.astype(f"<i{size}").tobytes()


def unpacked(key: bytes) -> np.ndarray:
    return np.frombuffer(key, f"<i{key[0]}", offset=1).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x' x for integers of any size, as Python integers. Entries are cut into digits of 20 bits,
    whose products stay exact in floating point for up to 4,096 rows at a time."""
    digits, rest = [], x
    while True:
        digits.append((rest & 0xFFFFF).astype(float))
        rest = rest >> 20
        if ((rest == 0) | (rest == -1)).all():
            digits[-1] += rest * float(1 << 20)  # the sign
            break
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            for at in range(0, len(x), 4096):
                total += (a[at:at + 4096].T @ b[at:at + 4096]).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def _limbs(value: int) -> list[int]:
    """Digits of 32 bits, lowest first; the last one carries the sign."""
    return [value >> 32 * i & 0xFFFFFFFF for i in range(LIMBS - 1)] + [value >> 32 * (LIMBS - 1)]


def scatter(vectors: DataFrame, column: str, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and products of the distinct integer vectors. Copies are dropped before
    anything is summed, and every task sends one row for each cell of the matrix."""
    def keys(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(packed(integer_vectors(b.column(0), width)[1]), pa.binary())], ["key"])

    upper = np.triu_indices(width)

    def sums(batches):
        n, total, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for b in batches:
            if b.num_rows:
                x = np.stack([unpacked(k.as_py()) for k in b.column(0)])
                n += len(x)
                total += x.astype(object).sum(axis=0)
                products += exact_products(x)
        cells = np.array([_limbs(int(v)) for v in (n, *total, *products[upper])], np.int64)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), *map(pa.array, cells.T.copy())],
                                             ["cell", *names])

    names = [f"limb_{i}" for i in range(LIMBS)]
    distinct = vectors.select(F.col(f"`{column}`")).mapInArrow(keys, "key binary").distinct()
    rows = (distinct.mapInArrow(sums, "cell long, " + ", ".join(f"{x} long" for x in names))
            .groupBy("cell").agg(*[F.sum(x).alias(x) for x in names]).collect())
    values = {r.cell: sum(r[x] << 32 * i for i, x in enumerate(names)) for r in rows}
    if not values:
        return 0, [0] * width, np.zeros((width, width), object)
    products = np.zeros((width, width), object)
    products[upper] = [values[1 + width + i] for i in range(len(upper[0]))]
    products.T[upper] = products[upper]
    return values[0], [values[1 + i] for i in range(width)], products


def primes_below(limit: int, count: int) -> list[int]:
    """The largest ``count`` primes under ``limit``, which is at most 2^32."""
    def prime(p: int) -> bool:
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 7, 61):  # enough for numbers of 32 bits
            y = pow(base, odd, p)
            if y not in (1, p - 1) and all((y := y * y % p) != p - 1 for _ in range(twos - 1)):
                return False
        return True

    found, p = [], limit - 1 - limit % 2
    while len(found) < count:
        if prime(p):
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo each prime under 2^31, constant term first. The
    matrix is brought to Hessenberg form, zero below the first subdiagonal, by row operations
    that are undone on the columns; all primes are worked on side by side."""
    d, p = len(matrix), np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each, q = np.arange(len(p)), p[:, None, None]
    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot].copy(), h[each, k + 1].copy()
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot].copy(), h[each, :, k + 1].copy()
        inverse = np.array([pow(int(v), -1, int(r)) if v else 0 for v, r in zip(h[:, k + 1, k], p)])
        u = h[:, k + 2:, k] * inverse[:, None] % p[:, None]
        h[:, k + 2:] = (h[:, k + 2:] - u[:, :, None] * h[:, k + 1, None] % q) % q
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * u[:, None] % q).sum(axis=2)) % p[:, None]
    # The polynomial of each leading block follows from those of the smaller blocks.
    blocks = np.zeros((d + 1, len(p), d + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, d + 1):
        new = np.roll(blocks[k - 1], 1, axis=1)
        factor = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            new = (new - (h[:, i, k - 1] * factor % p)[:, None] * blocks[i]) % p[:, None]
            if i:
                factor = factor * h[:, i, i - 1] % p
        blocks[k] = new
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), constant term first, for a symmetric integer matrix
    without negative roots. Its primes are shared out over Spark tasks."""
    d, trace = len(matrix), int(np.trace(matrix))
    # With roots of one sign, the coefficient of t^(d-k) is largest when all are equal.
    bits = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)).bit_length() + 1
    primes = primes_below(1 << 31, bits // 30 + 1)

    def reduce(batches):
        for b in batches:
            for at in range(0, b.num_rows, PRIMES_A_TASK):
                share = b.column(0).slice(at, PRIMES_A_TASK)
                found = polynomial_modulo(matrix, share.to_pylist())
                yield pa.RecordBatch.from_arrays([share, pa.array(found.tolist(), pa.list_(pa.int64()))], ["p", "c"])

    tasks = -(-len(primes) // PRIMES_A_TASK)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    rows = dealt.mapInArrow(reduce, "p long, c array<long>").collect()
    value, modulus = [0] * (d + 1), 1
    for p, residues in sorted(map(tuple, rows)):
        inverse = pow(modulus, -1, p)
        value = [v + (r - v) * inverse % p * modulus for v, r in zip(value, residues)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value]


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots in falling order, each as often as it occurs and as
    (m, s), which stands for m / 2^s. All roots of the polynomial must be real and none negative:
    then exactly as many lie above a as the coefficients of p(t + a) change their signs."""
    def above(c: list[int], a: int) -> int:
        c = c[:]
        for i in range(len(c) - 1):
            for j in range(len(c) - 2, i - 1, -1):
                c[j] += a * c[j + 1]
        signs = [v > 0 for v in c if v]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def value(c: list[int], a: int) -> int:
        total = 0
        for v in reversed(c):
            total = total * a + v
        return total

    d, top = len(polynomial) - 1, 1 << abs(polynomial[-2]).bit_length()  # no root exceeds their sum
    found = []
    for i in range(1, min(count, above(polynomial, 0)) + 1):
        c, low, high, scale, counts = polynomial, 0, top, 0, [above(polynomial, 0), 0]
        while (high - low) << ROOT_BITS > low:
            if high - low < 2:
                c = [v << 32 * (d - k) for k, v in enumerate(c)]
                low, high, scale = low << 32, high << 32, scale + 32
            middle = (low + high) // 2
            if counts[0] - counts[1] > 1:
                n = above(c, middle)
                low, high, counts = (middle, high, [n, counts[1]]) if n >= i else (low, middle, [counts[0], n])
            else:  # a single root between low and high: the sign tells the side
                v = value(c, middle)
                if v == 0:
                    low = high = middle
                elif (v > 0) == (counts[1] % 2 == 0):
                    high = middle
                else:
                    low = middle
        found.append((high, scale))
    return found


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> list[list[Decimal]]:
    """A unit vector for each root that the matrix less that root sends almost to zero, by inverse
    iteration. Vectors are kept at right angles, so a root that occurs twice gets two of them.
    The largest entry of each is positive."""
    d, found = len(matrix), []
    with localcontext() as ctx:
        ctx.prec = DIGITS
        for number, (m, scale) in enumerate(roots):
            root = Decimal(m) / (1 << scale)
            a = [[Decimal(int(v)) - (root if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
            order = list(range(d))
            tiny = root.scaleb(5 - DIGITS)
            for k in range(d):  # triangular factors, kept in place
                best = max(range(k, d), key=lambda i: abs(a[i][k]))
                a[k], a[best], order[k], order[best] = a[best], a[k], order[best], order[k]
                a[k][k] = a[k][k] or tiny
                for i in range(k + 1, d):
                    if a[i][k]:
                        f = a[i][k] = a[i][k] / a[k][k]
                        a[i][k + 1:] = [x - f * y for x, y in zip(a[i][k + 1:], a[k][k + 1:])]
            start = np.random.default_rng([d, number]).integers(1, 1000, d)
            v = [Decimal(int(x)) for x in start]
            for _ in range(4):
                v = [v[i] for i in order]
                for i in range(d):
                    v[i] -= sum((x * y for x, y in zip(a[i][:i], v)), Decimal(0))
                for i in reversed(range(d)):
                    v[i] = (v[i] - sum((x * y for x, y in zip(a[i][i + 1:], v[i + 1:])), Decimal(0))) / a[i][i]
                for _ in range(2):
                    for other in found:
                        along = sum(x * y for x, y in zip(v, other))
                        v = [x - along * y for x, y in zip(v, other)]
                    size = sum(x * x for x in v).sqrt()
                    v = [x / size for x in v]
            turn = 1 if max(v, key=abs) > 0 else -1
            found.append([x * turn for x in v])
    return found


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the distinct integer vectors of ``column``, or None if none of them
    varies: no usable vector, or a single distinct one. Fewer than ``components`` come back when
    the vectors vary in fewer directions, as nothing can be whitened along the rest.

    The length that most vectors have counts (on a tie, the longer one). See ``integer_vectors``
    for the rows that take no part. The matrix has one row per dimension, whatever the number of
    vectors; work on it grows with about the fourth power of the dimensions."""
    lengths = vectors.groupBy(F.size(F.col(f"`{column}`")).alias("width")).count().filter("width > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if not common:
        return None
    n, sums, products = scatter(vectors, column, common.width)
    s = np.array(sums, object)
    matrix = n * products - np.outer(s, s)
    trace = int(np.trace(matrix))
    if not trace:
        return None
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components)
    exact = null_vectors(matrix, roots)
    rounded = np.array([[float(x) for x in v] for v in exact])
    values = [m / (1 << scale) for m, scale in roots]
    # Whitening is linear, so the covariance of its results follows from the exact matrix.
    error = 0.0
    with localcontext() as ctx:
        ctx.prec = DIGITS
        axes = [[Decimal(x) for x in v] for v in rounded.tolist()]
        images = [[sum(Decimal(int(m)) * x for m, x in zip(row, v)) for row in matrix] for v in axes]
        for i, v in enumerate(axes):
            for j, image in enumerate(images):
                size = (Decimal(values[i]) * Decimal(values[j])).sqrt()
                error = max(error, abs(float(sum(x * y for x, y in zip(v, image)) / size - (i == j))))
    return Whitening(n, tuple(sums), tuple(values), rounded, tuple(v / trace for v in values), error)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding", into: str = "whitening") -> DataFrame:
    """``vectors`` without the rows that hold no usable vector, each with a struct ``into`` of
    ``deviation``, the exact sum over dimensions of (n * x - S)^2 (null if a long can't hold it),
    and ``whitened``, its coordinate along every component. A column named ``into`` is replaced;
    all others stay. Repeated rows are separate rows."""
    width, n = len(fitted.sums), fitted.n
    sums = np.array(fitted.sums, object)
    along = fitted.components.T / np.sqrt(np.array(fitted.roots))

    @F.arrow_udf("deviation long, whitened array<double>")
    def place(column: pa.Array) -> pa.Array:
        usable, x = integer_vectors(column, width)
        far = n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, fitted.sums))
        small = width * far * far < LONG.max
        off = x * n - sums.astype(np.int64) if small else x.astype(object) * n - sums
        squares = (off * off).sum(axis=1)
        deviation = pa.array(squares if small else [v if v <= LONG.max else None for v in squares], pa.int64())
        whitened = pa.array(list(off.astype(float) @ along), pa.list_(pa.float64()))
        found = pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])
        return found.take(pa.array(np.cumsum(usable) - 1, mask=~usable))

    place = place.asNondeterministic()  # else the filter below would run it a second time
    return vectors.withColumn(into, place(F.col(f"`{column}`"))).filter(F.col(f"`{into}`").isNotNull())


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the first four principal components of all distinct ones, with
    variance 1 along each. Empty if the embeddings don't vary."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    shares = F.array(*[F.lit(x) for x in fitted.explained]) if fitted else F.array().cast("array<double>")
    if fitted:
        placed = whiten(vectors, fitted)
    else:
        placed = vectors.limit(0).withColumn("whitening", F.lit(None).cast("struct<deviation:long,whitened:array<double>>"))
    return (placed.select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error")))
