"""Fit and grade many penalised logistic regressions on the same rows together.

All models of a grid read the same rows, so each pass over them serves every model: tasks add up
gradients and curvatures of their own rows, and the driver, which sees only these sums, takes a
Newton step for each model.  A handful of passes fits the whole grid to its optimum, where separate
fits would read the rows dozens of times each.

The objective is that of Spark's ``LogisticRegression``: mean log-loss plus
``reg * (mix * L1 + (1 - mix) / 2 * L2^2)`` over coefficients of features divided by their sample
deviation, with a free intercept.  Functions that run in tasks are closures, which need nothing but
NumPy and Arrow there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A step that changes no coefficient of the scaled features by more ends a fit: the error after a
#: Newton step is about the square of the step.
TOLERANCE = 1e-6
#: Scores that are sorted together when models are graded.
SCORES_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class Penalty:
    """One model of a grid; ``left_out`` holds the places of features that it does without."""

    reg_param: float
    elastic_net_param: float
    left_out: tuple[int, ...] = ()


def _reader() -> Callable:
    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Features (one row for each) and labels of a batch, in parts of any size."""
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
        if len(labels):
            yield values.reshape(len(labels), -1).T, labels

    return read


def _about(rows: DataFrame, read: Callable) -> tuple[int, float, np.ndarray]:
    """The number of rows, the share of label 1, and each feature's mean, sample deviation, minimum and maximum."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in read(batch):
                centre = x.mean(axis=1)
                spread = ((x - centre[:, None]) ** 2).sum(axis=1)
                yield pa.record_batch({"n": [len(y)], "true": [float(y.sum())], "about": pa.array(
                    [np.concatenate([centre, spread, x.min(axis=1), x.max(axis=1)])], pa.list_(pa.float64()))})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for batch in describe(batches) for part in batch.to_pylist()]
        if parts:
            n, true, about = total(parts)
            yield pa.record_batch({"n": [n], "true": [true], "about": pa.array([about.ravel()], pa.list_(pa.float64()))})

    def total(parts: list) -> tuple[int, float, np.ndarray]:
        sizes = np.array([p["n"] for p in parts])
        each = np.array([p["about"] for p in parts]).reshape(len(parts), 4, -1)
        centre = sizes @ each[:, 0] / sizes.sum()
        spread = each[:, 1].sum(axis=0) + sizes @ (each[:, 0] - centre) ** 2
        return int(sizes.sum()), sum(p["true"] for p in parts), np.array([centre, spread, each[:, 2].min(axis=0), each[:, 3].max(axis=0)])

    parts = rows.mapInArrow(combine, "n long, true double, about array<double>").collect()
    if not parts:
        return 0, 0.0, np.zeros((0, 4))
    n, true, about = total(parts)
    about[1] = np.sqrt(about[1] / max(n - 1, 1))
    return n, true / n, about.T


def _sums(rows: DataFrame, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, n: int,
          read: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean log-loss, gradient and curvature of every model (a row of ``weights``, intercept first)."""
    models, width = weights.shape
    first, second = np.triu_indices(width)
    starts = np.searchsorted(first, np.arange(width + 1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, 1 + width + len(first)))
        for batch in batches:
            for features, y in read(batch):
                x = np.ones((width, len(y)))
                x[1:] = (features - centre[:, None]) * scale[:, None]
                margins = weights @ x
                small = np.exp(-np.abs(margins))
                chance = np.where(margins >= 0, 1.0, small) / (1 + small)
                total[:, 0] += (np.log(1 + small) + np.maximum(margins, 0) - y * margins).sum(axis=1)
                total[:, 1:1 + width] += (chance - y) @ x.T
                products = np.empty((len(first), len(y)))
                for j in range(width):
                    np.multiply(x[j], x[j:], out=products[starts[j]:starts[j + 1]])
                total[:, 1 + width:] += (chance * (1 - chance)) @ products.T
        yield pa.record_batch({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    total = sum(np.reshape(part["sums"], (models, -1)) for part in rows.mapInArrow(add, "sums array<double>").collect()) / n
    curvature = np.zeros((models, width, width))
    curvature[:, first, second] = curvature[:, second, first] = total[:, 1 + width:]
    return total[:, 0], total[:, 1:1 + width], curvature


def _step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The minimum of the objective's quadratic approximation at ``weights``, by coordinate descent."""
    new, slope = weights.copy(), gradient.copy()
    free = [j for j in range(len(weights)) if curvature[j, j] > 0 and math.isfinite(l1[j])]
    for _ in range(1000):
        largest = 0.0
        for j in free:
            pull = new[j] * curvature[j, j] - slope[j]
            value = math.copysign(max(abs(pull) - l1[j], 0.0), pull) / (curvature[j, j] + l2[j])
            change = value - new[j]
            if change:
                slope += curvature[:, j] * change
                new[j] = value
                largest = max(largest, abs(change))
        if largest < 1e-12:
            break
    return new


def fit_grid(rows: DataFrame, grid: Sequence[Penalty], max_passes: int = 20, read: Callable | None = None) -> np.ndarray:
    """Fit every model of ``grid`` on ``rows`` (``label`` 0 or 1, ``features`` an array of doubles).

    Returns a row for each model: its intercept and its coefficients on the features' own scale.  A
    constant feature gets the coefficient 0, and so do all if only one label occurs.
    ``rows`` should be cached, since every pass reads them.  They may have another form if ``read``
    turns their Arrow batches into features and labels (see ``coded_rows``).
    """
    read = read or _reader()
    n, share, about = _about(rows, read)
    weights = np.zeros((len(grid), 1 + len(about)))
    if not n or share in (0.0, 1.0):
        return weights
    centre, varies = about[:, 0], about[:, 2] < about[:, 3]
    scale = np.where(varies, 1 / np.where(varies, about[:, 1], 1.0), 0.0)
    weights[:, 0] = math.log(share / (1 - share))
    l1, l2 = np.zeros_like(weights), np.zeros_like(weights)
    for g, penalty in enumerate(grid):
        l1[g, 1:] = penalty.reg_param * penalty.elastic_net_param
        l2[g, 1:] = penalty.reg_param * (1 - penalty.elastic_net_param)
        l1[g, [1 + j for j in penalty.left_out]] = math.inf
    trial, lowest = weights.copy(), np.full(len(grid), math.inf)
    open_ = list(range(len(grid)))
    for _ in range(max_passes):
        loss, gradient, curvature = _sums(rows, centre, scale, trial[open_], n, read)
        for i, g in enumerate(list(open_)):
            size = np.abs(trial[g])
            penalty = (np.where(size > 0, l1[g], 0.0) * size + l2[g] / 2 * size ** 2).sum()
            if loss[i] + penalty > lowest[g] + 1e-12:  # the step went too far
                trial[g] = (weights[g] + trial[g]) / 2
                continue
            weights[g], lowest[g] = trial[g], loss[i] + penalty
            trial[g] = _step(weights[g], gradient[i], curvature[i], l1[g], l2[g])
            if np.abs(trial[g] - weights[g]).max() < TOLERANCE:
                weights[g] = trial[g]
                open_.remove(g)
        if not open_:
            break
    weights[:, 1:] *= scale
    weights[:, 0] -= weights[:, 1:] @ centre
    return weights


def _scorer(weights: np.ndarray, read: Callable) -> Callable:
    def score(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Scores of every model, one row each, and labels.  Sums run feature by feature, so equal
        rows get equal scores wherever they stand."""
        found = [(np.zeros((len(weights), 0)), np.zeros(0))]
        for x, y in read(batch):
            scores = np.repeat(weights[:, :1], len(y), axis=1)
            for j, feature in enumerate(x):
                scores += weights[:, 1 + j:2 + j] * feature
            found.append((scores, y))
        return np.hstack([f[0] for f in found]), np.concatenate([f[1] for f in found])

    return score


def _cut_points(rows: DataFrame, score: Callable, models: int, scores_per_range: int) -> np.ndarray:
    """Scores that cut each model's scores into ranges of about ``scores_per_range``."""
    kept = np.linspace(0, 1, 101)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, []
        for batch in batches:
            scores = score(batch)[0]
            n += scores.shape[1]
            found.append(scores[:, ::16])
        if n:
            yield pa.record_batch({"n": [n], "spread": pa.array([np.quantile(np.hstack(found), kept, axis=1).T.ravel()], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(spread, "n long, spread array<double>").collect()
    n_ranges = -(-sum(r["n"] for r in parts) // scores_per_range)
    if n_ranges < 2:
        return np.zeros((models, 0))
    return np.quantile(np.hstack([np.reshape(r["spread"], (models, -1)) for r in parts]), np.linspace(0, 1, n_ranges + 1)[1:-1], axis=1).T


def grid_auc(rows: DataFrame, weights: np.ndarray, scores_per_range: int = SCORES_PER_RANGE, read: Callable | None = None) -> list[float]:
    """Exact ROC AUC on ``rows`` of every model that ``fit_grid`` returned, ties counting one half.

    Each model's scores are cut into ranges that are sorted by different tasks; where the cuts lie
    only balances the work.  Without true labels an AUC is 0, without false ones 1.
    """
    score = _scorer(weights, read or _reader())
    cuts = _cut_points(rows, score, len(weights), scores_per_range)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, y = score(batch)
            out = []
            for g, own in enumerate(scores):
                sides = [np.sort(own[y == label]) for label in (1, 0)]
                ends = [[0, *np.searchsorted(side, cuts[g], side="right"), len(side)] for side in sides]
                for k in range(len(cuts[g]) + 1):
                    parts = [side[end[k]:end[k + 1]].tobytes() for side, end in zip(sides, ends)]
                    if any(parts):
                        out.append((g, k, *parts))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names) if out else empty

    def rank(table: pa.Table) -> pa.Table:
        true, false = (np.sort(np.frombuffer(b"".join(table.column(c).to_pylist()))) for c in names[2:])
        wins = (np.searchsorted(false, true, "left") + np.searchsorted(false, true, "right")).sum() / 2
        return pa.table({"model": table.column("model")[:1], "part": table.column("part")[:1],
                         "true": [float(len(true))], "false": [float(len(false))], "wins": [float(wins)]})

    names, types = ["model", "part", "true", "false"], [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)
    dealt = rows.mapInArrow(deal, "model int, part int, true binary, false binary")
    ranked = dealt.groupBy("model", "part").applyInArrow(rank, "model int, part int, true double, false double, wins double")
    true, false, wins = (np.zeros(len(weights)) for _ in range(3))
    for r in sorted(ranked.collect(), key=lambda r: r["part"]):
        wins[r["model"]] += r["wins"] + r["true"] * false[r["model"]]
        true[r["model"]] += r["true"]
        false[r["model"]] += r["false"]
    return [float(w / (t * f)) if t and f else 0.5 if t == f else float(t > 0) for t, f, w in zip(true, false, wins)]
