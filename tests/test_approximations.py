"""Approximate jobs stay within their stated error bounds, checked against exact counts."""

from pyspark.sql import functions as F

from lendwise.plans import profiling
from lendwise.sources.tables import read_table
from lendwise.spec import MEASURES, MONEY_MEASURES


def test_distinct_estimates_within_ten_percent(spark, odd_dir):
    df = read_table(spark, odd_dir, "loan_applications")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
    values = df.agg(*[F.count(c).alias(c) for c in df.columns]).first()
    for r in profiling.approx_distinct_levels(spark, odd_dir).collect():
        c = r["column_name"]
        assert r["n_values"] == values[c]
        assert abs(r["n_distinct_approx"] - exact[c]) <= 0.1 * exact[c] + 1, c


def _rank_bounds(df, col, value):
    n = df.where(F.col(col).isNotNull()).count()
    at_most = df.where(F.col(col) <= value).count()
    at_least = df.where(F.col(col) >= value).count()
    return n, at_most, at_least


def test_approximate_medians_meet_rank_bound(spark, odd_dir):
    df = read_table(spark, odd_dir, "loan_applications")
    for r in profiling.approx_fill_values(spark, odd_dir).collect():
        n, at_most, at_least = _rank_bounds(df, r["column_name"], r["median_approx"])
        assert r["n"] == n
        assert at_most >= 0.49 * n and at_least >= 0.49 * n
        assert df.where(F.col(r["column_name"]) == r["median_approx"]).count() > 0


def test_approximate_quartiles_meet_rank_bound_and_count_exactly(spark, odd_dir):
    df = read_table(spark, odd_dir, "loan_applications")
    for r in profiling.approx_outlier_fences(spark, odd_dir).collect():
        c = r["column_name"]
        assert c in MONEY_MEASURES
        n, at_most, at_least = _rank_bounds(df, c, r["q1"])
        assert at_most >= 0.24 * n and at_least >= 0.74 * n
        n, at_most, at_least = _rank_bounds(df, c, r["q3"])
        assert at_most >= 0.74 * n and at_least >= 0.24 * n
        outside = df.where((F.col(c) < r["low"]) | (F.col(c) > r["high"])).count()
        assert r["n_outliers"] == outside


def test_heavy_hitter_candidates_never_miss(spark, odd_dir):
    df = read_table(spark, odd_dir, "loan_applications")
    found = {(r["column_name"], r["value"]) for r in profiling.approx_frequent_values(spark, odd_dir).collect()}
    exact = {(r["column_name"], r["value"]) for r in profiling.frequent_values(spark, odd_dir).collect()}
    assert exact <= found
    for c in MEASURES:
        assert sum(1 for col, _ in found if col == c) <= 2
