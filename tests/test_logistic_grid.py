"""A whole grid of penalised fits in a few passes: the same optimum and AUC as single fits of Spark ML."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lendwise.operators import logistic_grid
from lendwise.operators.logistic_grid import Penalty, fit_grid, grid_auc


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: the first feature decides most, the last one never changes.
    draws = np.random.default_rng(5)
    x = np.column_stack([draws.integers(0, 2, 3000), draws.normal(17, 3, 3000).round(1), draws.integers(0, 4, 3000), np.full(3000, 0.1)])
    y = draws.random(3000) < 1 / (1 + np.exp(2.5 * x[:, 0] - 0.1 * (x[:, 1] - 17)))
    return spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "label double, features array<double>").persist()


def test_grid_equals_single_fits(rows, monkeypatch):
    passes = []
    sums = logistic_grid._sums
    monkeypatch.setattr(logistic_grid, "_sums", lambda *a: passes.append(1) or sums(*a))
    grid = [Penalty(0.1, 0.5), Penalty(0.001, 0.1), Penalty(0.01, 0.3), Penalty(0.01, 0.3, left_out=(1,))]
    found = fit_grid(rows, grid)
    assert len(passes) <= 10  # for all models together
    aucs, in_ranges = grid_auc(rows, found), grid_auc(rows, found, scores_per_range=400)
    assert in_ranges == pytest.approx(aucs, abs=1e-12)
    for penalty, weights, auc in zip(grid, found, aucs):
        kept = [F.lit(0.0) if j in penalty.left_out else F.col("features")[j] for j in range(4)]
        vectors = rows.select("label", array_to_vector(F.array(*kept)).alias("features"))
        single = LogisticRegression(regParam=penalty.reg_param, elasticNetParam=penalty.elastic_net_param, maxIter=500, tol=1e-12).fit(vectors)
        assert weights == pytest.approx([single.intercept, *single.coefficients], abs=1e-5)
        assert weights[4] == 0.0
        assert auc == pytest.approx(BinaryClassificationEvaluator(numBins=0).evaluate(single.transform(vectors)), abs=1e-4)


def test_one_outcome_gives_equal_scores(rows):
    same = rows.where("label = 1")
    found = fit_grid(same, [Penalty(0.01, 0.1)])
    assert not found.any()
    assert grid_auc(rows, found) == [0.5]
    assert grid_auc(same, found) == [1.0]
    assert grid_auc(rows.where("label = 0"), found) == [0.0]
