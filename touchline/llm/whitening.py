"""Whitening of embeddings with components from the exact characteristic polynomial of their scatter.

Vector entries become integers, so their scatter matrix is summed without
rounding, whatever the partitioning. Its characteristic polynomial is worked
out modulo many primes, one Hessenberg reduction each, spread over the tasks,
and put together by the Chinese remainder theorem. All roots of a symmetric
matrix are real, so the sign changes of the shifted polynomial count the
eigenvalues above any point exactly, multiple ones included: halving intervals
isolates each eigenvalue to any precision. The components span the null spaces
of the matrix less its eigenvalues, found by inverse iteration with 60 digits.

The work besides the two passes over the vectors depends on their length only:
it grows with its fourth power and takes about two seconds at 64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import stored
from touchline.llm.vectors import usable_vectors, vector_matrix
from touchline.sources.tables import table_path

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
# Entries are cut to this size (a billion in units of the vectors), so that all sums fit 38 digits.
LARGEST = 1 << 40
# Bits to which eigenvalues are isolated, and digits of the inverse iteration.
ROOT_BITS, DIGITS = 70, 60


@dataclass
class Whitening:
    """Sums of the integer vectors, and unit components with their eigenvalues in falling order."""

    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: list[float]
    explained: list[float]


def integer_entries(column: pa.Array) -> np.ndarray:
    """``floor(1024 * c)`` of each entry, without the offset."""
    return np.clip(np.floor(SCALE * vector_matrix(column)), -LARGEST, LARGEST).astype(np.int64)


def exact_scatter(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers."""
    size = int(np.abs(rows).max(initial=0))
    if size * size * len(rows) < 1 << 53:
        part = rows.astype(np.float64)  # no partial sum can round
        return (part.T @ part).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one task by place: the upper triangle of products with a 1 put before each vector."""
    total = None
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            rows = integer_entries(batch.column("vector").slice(start, 4096))
            part = exact_scatter(np.column_stack([np.ones(len(rows), np.int64), rows]))
            total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])


def integer_scatter(usable: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums per entry with the offset, and n^2 times their covariance, all exact."""
    sums = (usable.select("vector").mapInArrow(partial_sums, "i int, j int, value decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    products = np.zeros((length + 1, length + 1), object)
    for i, j, value in sums:
        products[i, j] = products[j, i] = int(value)
    count, plain = products[0, 0], products[0, 1:]
    return count, [int(s) + OFFSET * count for s in plain], count * products[1:, 1:] - np.outer(plain, plain)


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that settle every number of 32 bits."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    for base in (2, 7, 61):
        x = pow(base, odd >> twos, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes of 31 bits whose product exceeds ``bound``."""
    primes, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial modulo ``p``, lowest power first, by reduction to Hessenberg form."""
    a = (matrix % p).astype(np.int64)
    size = len(a)
    for k in range(1, size - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factors = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1:] = (a[k + 1:] - factors[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factors % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, size + 1):
        row = np.roll(leading[k - 1], 1) - a[k - 1, k - 1] * leading[k - 1] % p
        path = 1
        for i in range(k - 1, 0, -1):
            path = path * int(a[i, i - 1]) % p
            if not path:
                break
            row -= int(a[i - 1, k - 1]) * path % p * leading[i - 1] % p
        leading[k] = row % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of the characteristic polynomial of a positive semidefinite integer matrix, lowest power first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Sums of products of k eigenvalues are largest when all are equal.
    bound = max(math.comb(size, k) * (-(-trace // size)) ** k for k in range(size + 1))
    primes = primes_beyond(2 * bound + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p) for p in batch.column("prime").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found, pa.list_(pa.int64()))],
                                             ["prime", "residues"])

    tasks = min(-(-len(primes) // 8), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInArrow(residues, "prime long, residues array<long>").collect())
    product = math.prod(primes)
    total = np.zeros(size + 1, object)
    for prime, values in rows:
        rest = product // prime
        total += np.array(values, object) * (rest * pow(rest, -1, prime))
    return [int(c) - product if c > product // 2 else int(c) for c in total % product]


def eigenvalues_above(polynomial: list[int], point: Fraction) -> int:
    """How many roots exceed ``point``, given that all are real: sign changes after shifting the polynomial there."""
    degree = len(polynomial) - 1
    bits = point.denominator.bit_length() - 1  # the denominator is a power of two
    shifted = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    for k in range(degree):
        for i in range(degree - 1, k - 1, -1):
            shifted[i] += point.numerator * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_eigenvalues(polynomial: list[int], most: int) -> list[Fraction]:
    """Up to ``most`` positive eigenvalues in falling order, multiple ones repeated."""
    above = {Fraction(0): eigenvalues_above(polynomial, Fraction(0))}
    limit = Fraction(1 << max(1, -polynomial[-2]).bit_length())  # above the trace
    above[limit] = 0
    found = []
    for k in range(1, min(most, above[Fraction(0)]) + 1):
        low = max(x for x, n in above.items() if n >= k)
        high = min(x for x, n in above.items() if n < k)
        while high - low > low / (1 << ROOT_BITS):
            middle = (low + high) / 2 if low or high <= 1 else Fraction(1 << (high.numerator.bit_length() // 2))
            above[middle] = eigenvalues_above(polynomial, middle)
            low, high = (middle, high) if above[middle] >= k else (low, middle)
        found.append((low + high) / 2)
    return found


def solver(matrix: np.ndarray):
    """A function that solves ``matrix @ x = b``, from the matrix's triangular factors."""
    a, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if not a[k, k]:
            a[k, k] = Decimal(10) ** -DIGITS  # the eigenvalue is exact
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k in range(len(a)):
            x[k + 1:] -= a[k + 1:, k] * x[k]
        for k in range(len(a) - 1, -1, -1):
            x[k] /= a[k, k]
            x[:k] -= a[:k, k] * x[k]
        return x

    return solve


def unit_components(matrix: np.ndarray, eigenvalues: list[Fraction]) -> np.ndarray:
    """One unit eigenvector per eigenvalue as columns; those of equal eigenvalues are orthogonal."""
    with localcontext() as context:
        context.prec = DIGITS
        scale = Decimal(int(np.trace(matrix)))
        scaled = np.array([[Decimal(int(v)) / scale for v in row] for row in matrix], object)
        found = []
        for place, value in enumerate(eigenvalues):
            shift = Decimal(value.numerator) / Decimal(value.denominator) / scale
            solve = solver(scaled - np.diag([shift] * len(matrix)))
            x = np.array([Decimal(1 + (7 * i + 3 * place) % 11) for i in range(len(matrix))], object)
            for _ in range(4):
                x = solve(x)
                for other in found:
                    x = x - other * (x @ other)
                x = x / (x @ x).sqrt()
            found.append(x * (1 if max(x, key=abs) > 0 else -1))
    return np.array(found, object).T.astype(np.float64)


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``vectors`` (column ``vector``, finite, all of one length)."""
    count, sums, matrix = integer_scatter(vectors, length)
    trace = int(np.trace(matrix))
    roots = largest_eigenvalues(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    return Whitening(count, sums, unit_components(matrix, roots) if roots else np.zeros((length, 0)),
                     [float(r / count**2) for r in roots], [float(r / trace) for r in roots])


def project(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Exact squared distance from the mean (times n^2) and whitened coordinates of each vector."""
    weights = model.components / np.sqrt(model.eigenvalues)
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            x = integer_entries(part.column("vector")) + OFFSET
            small = int(np.abs(x).max(initial=0)) * model.count < 1 << 61
            centred = model.count * x.astype(np.int64 if small else object) - np.array(model.sums, object if not small else np.int64)
            widest = int(np.abs(centred).max(initial=0))
            exact = centred if widest * widest * centred.shape[1] < 1 << 62 else centred.astype(object)
            squares = (exact * exact).sum(1).tolist()
            white = (centred.astype(np.float64) / model.count) @ weights
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([str(s) for s in squares]),
                 pa.array(white.tolist(), pa.list_(pa.float64()))], ["id", "deviation", "white"])


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: number of vectors, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``deviation`` is the squared distance of n times the vector from the sum
    of all, exact, or null from 2^63 on (``deviation_text`` has its digits).
    ``identity_error`` is how far the covariance of the results is from the
    identity at most. Rows whose vector is null, empty or has nulls or
    non-finite entries are left out, as are vectors of another length than
    most; repeated rows count. There are only as many components as the
    vectors span dimensions: none for a single vector or equal ones, hence no
    rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col)
    length = (usable.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    ids = vectors.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    rows = spark.createDataFrame([], f"id {ids}, deviation string, white array<double>")
    model = Whitening(0, [], np.zeros((0, 0)), [], [])
    error = None
    if length:
        usable = usable.filter(F.size("vector") == length[0])
        model = fit_whitening(usable, length[0], components)
    if model.eigenvalues:
        rows = stored(usable.mapInArrow(lambda batches: project(batches, model), rows.schema), "whitened")
        places = range(len(model.eigenvalues))
        white = [F.col("white")[i] for i in places]
        error = rows.agg(F.greatest(*[F.abs(F.covar_pop(white[i], white[j]) - int(i == j)) for i in places for j in range(i + 1)],
                                    F.lit(0.0))).first()[0]
    return (rows.select("id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
                    F.lit(np.array([*model.explained, 0.0]))[F.col("place")].alias("explained"),
                    F.lit(error).cast("double").alias("identity_error"), F.col("deviation").alias("deviation_text")))


def run_whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table whitened to its eight strongest components."""
    return whitened(spark.read.parquet(table_path(folder, "embeddings")))
