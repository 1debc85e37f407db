"""AUC, standard error and p-value against a calculation over all pairs."""

import math
import random
import statistics

from pyspark.sql import functions as F

from lendwise.operators.auc_comparison import compare_auc


def pairwise(rows, score):
    """The share of opposite rows that each row is ranked correctly against."""
    shares = {}
    for i, positive, *_ in rows:
        own = score(i)
        others = [score(j) for j, other, *_ in rows if other != positive]
        right = [0.5 if o == own else float((own > o) == positive) for o in others]
        shares[i] = sum(right) / len(right)
    return shares


def test_comparison_matches_all_pairs(spark):
    r = random.Random(7)
    rows = [(i, p := r.random() < 0.4, r.randrange(12) + 3 * p, r.randrange(9) + p) for i in range(120)]
    table = spark.createDataFrame(rows, "id int, positive boolean, a int, b int").withColumn("same", F.col("a") * 2)
    found = {c["score"]: c for c in compare_auc(table, "id", "positive", "a", ["b", "same"])}
    a, b = (pairwise(rows, lambda i, k=k: rows[i][k]) for k in (2, 3))
    sides = [[i for i, p, *_ in rows if p == side] for side in (True, False)]
    aucs = [statistics.mean(s[i] for i in sides[0]) for s in (a, b)]
    error = math.sqrt(sum(statistics.variance([a[i] - b[i] for i in side]) / len(side) for side in sides))
    expected = {"n": 120, "auc": aucs[0], "auc_other": aucs[1], "difference": aucs[0] - aucs[1], "standard_error": error,
                "p_value": 2 * (1 - statistics.NormalDist().cdf(abs(aucs[0] - aucs[1]) / error))}
    assert all(math.isclose(found["b"][name], value, rel_tol=1e-7, abs_tol=1e-12) for name, value in expected.items())
    assert (found["same"]["difference"], found["same"]["standard_error"], found["same"]["p_value"]) == (0.0, 0.0, 1.0)


def test_one_outcome_has_no_auc(spark):
    table = spark.createDataFrame([(1, True, 1, 2), (2, True, 2, 1)], "id int, positive boolean, a int, b int")
    [only] = compare_auc(table, "id", "positive", "a", ["b"])
    assert only["n"] == 2 and only["auc"] is None and only["p_value"] is None
