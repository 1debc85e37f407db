"""Rows that are unusual in two measures together, though perhaps in neither alone.

Distances are taken from the centre and covariance of the half of the rows that lies closest
together (the minimum covariance determinant), which outliers cannot shift.  Good starting halves are
found on a bounded sample; each is then improved on all rows: take the rows nearest to its centre,
compute centre and covariance anew, and repeat until the determinant stops falling.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import exact_percentiles
from lendwise.operators.statistics import exact_fences

#: Rows that starting points are looked for in, random starts there, and how many are improved on all rows.
SAMPLE_ROWS, STARTS, IMPROVED = 20_000, 100, 3
MAX_STEPS = 50
#: Median and 99.9% point of the squared distance of normally distributed pairs.
MEDIAN, LIMIT = 1.3863, 13.8155

Shape = tuple[np.ndarray, np.ndarray]


def _distances(points: np.ndarray, shape: Shape) -> np.ndarray:
    moved = points - shape[0]
    return np.einsum("ij,jk,ik->i", moved, np.linalg.inv(shape[1]), moved)


def starting_shapes(points: np.ndarray) -> list[Shape]:
    """Centres and covariances of the tightest halves found from random starts, best first."""
    random, half, found = np.random.default_rng(23), -(-len(points) // 2), []
    for _ in range(STARTS):
        own = points[random.choice(len(points), min(len(points), 4), replace=False)]
        last = np.inf
        while True:
            shape = own.mean(axis=0), np.cov(own.T, bias=True)
            determinant = np.linalg.det(shape[1])
            if len(own) == half and not determinant < last * (1 - 1e-9):
                break
            if determinant <= 0:
                shape = shape[0], shape[1] + np.eye(2) * max(np.trace(shape[1]), 1e-9) * 1e-6
            if len(own) == half:
                last = determinant
            own = points[np.argpartition(_distances(points, shape), half - 1)[:half]]
        found.append((determinant, shape))
    found.sort(key=lambda f: f[0])
    apart = [f for i, f in enumerate(found) if not i or f[0] > found[i - 1][0] * (1 + 1e-6)]
    return [shape for _, shape in apart[:IMPROVED]]


def _distance(x: Column, y: Column, shape: Shape) -> Column:
    (a, b), ((xx, xy), (_, yy)) = shape[0].tolist(), np.linalg.inv(shape[1]).tolist()
    return (x - a) * (x - a) * xx + 2 * (x - a) * (y - b) * xy + (y - b) * (y - b) * yy


def tightest_half(rows: DataFrame, x: str, y: str) -> Shape | None:
    """Centre and covariance of the half of the rows (rounded up) with the smallest determinant, or None
    if that is 0."""
    n = rows.count()
    if n < 3:
        return None
    order = F.xxhash64(F.lit("half"), *rows.columns)
    wanted = (min(n, SAMPLE_ROWS) << 64) // n - (1 << 63) - 1
    sample = np.array([tuple(r) for r in rows.where(order <= wanted).select(x, y).collect()])
    best, least = None, np.inf
    for shape in starting_shapes(sample):
        last = np.inf
        for _ in range(MAX_STEPS):
            if np.linalg.det(shape[1]) <= 1e-12 * np.trace(shape[1]) ** 2:
                return None
            away = rows.select(x, y, _distance(F.col(x), F.col(y), shape).alias("d"))
            farthest = away.agg(F.percentile_approx("d", -(-n // 2) / n, 100_000)).first()[0]
            near = away.where(F.col("d") <= farthest).agg(F.avg(x), F.avg(y), F.var_pop(x), F.covar_pop(x, y), F.var_pop(y)).first()
            shape = np.array(near[:2]), np.array([near[2:4], near[3:5]])
            determinant = np.linalg.det(shape[1])
            if not determinant < last * (1 - 1e-4):
                break
            last = determinant
        if determinant < least:
            best, least = shape, determinant
    return best if np.linalg.det(best[1]) > 1e-12 * np.trace(best[1]) ** 2 else None


def joint_outliers(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Rows with their ``distance``, scaled so that normally distributed pairs exceed LIMIT once in a
    thousand times, where it does; and ``outside_fence``: whether x or y alone would give them away.

    No rows if half of all lie on one line.
    """
    kept = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    shape = tightest_half(kept, x, y)
    if shape is None:
        return kept.limit(0).withColumns({"distance": F.lit(0.0), "outside_fence": F.lit(False)})
    measured = kept.withColumn("distance", _distance(F.col(x), F.col(y), shape))
    median = exact_percentiles(measured, "distance", [0.5], names=["median"]).first()["median"]
    fences = {f["column_name"]: f for f in exact_fences(kept, [x, y]).collect()}
    inside = [F.col(c).between(fences[c]["low"], fences[c]["high"]) for c in (x, y)]
    return measured.withColumns({"distance": F.col("distance") / median * MEDIAN, "outside_fence": ~(inside[0] & inside[1])}).where(
        F.col("distance") > LIMIT)
