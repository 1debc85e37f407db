"""Small hand-built inputs with known answers: powers, heavy hitters, contingency
cells, correlations, chi-square tests, dictionaries, buckets, AUC and moments."""

import contextlib
import io
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from lendwise.functions.chisq import chi2_upper_tail
from lendwise.functions.columns import power, term_bucket
from lendwise.operators import encoding, independence, profile, statistics
from lendwise.operators.ranking import exact_percentiles, roc_auc


def test_power_transform_zeroes_negative_zero_and_null(spark):
    df = spark.createDataFrame([(-8,), (0,), (1000,), (None,)], "x int")
    got = [r[0] for r in df.select(power(F.col("x"), 0.3333)).collect()]
    assert got == [0.0, 0.0, 9.997697679981565, 0.0]


def test_frequent_values_needs_more_than_half(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5]], "x int")
    assert statistics.frequent_values(df, ["x"], 0.5).count() == 0
    df2 = spark.createDataFrame([(i,) for i in [7, 7, 7, 1, None]], "x int")
    assert [tuple(r) for r in statistics.frequent_values(df2, ["x"], 0.5).collect()] == [("x", 7, 3)]


def test_approx_frequent_values_never_miss(spark):
    df = spark.createDataFrame([(7,)] * 6 + [(i,) for i in range(4)], "x int")
    values = {r["value"] for r in statistics.approx_frequent_values(df, ["x"], 0.5).collect()}
    assert 7 in values and len(values) <= 2


def test_contingency_fills_empty_cells_and_drops_null_level(spark):
    df = spark.createDataFrame([("Y", "a"), ("Y", "b"), ("N", "a"), ("N", None)], "loan_status string, f string")
    table = independence.outcome_table(df, {"f": None})
    grid = {(r["level"], r["loan_status"]): r["n"] for r in independence.contingency_long(table).collect()}
    assert grid == {("a", "Y"): 1, ("a", "N"): 1, ("b", "Y"): 1, ("b", "N"): 0}


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "x double, y double")
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in statistics.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("y", "x")] is None
    assert rows[("x", "x")] == 1.0 and rows[("y", "y")] is None


def _cells(spark, table):
    rows = [("f", level, table[0][li], table[1][li]) for li, level in enumerate("abcd"[:len(table[0])])]
    return spark.createDataFrame(rows, "feature string, level string, n__Y bigint, n__N bigint")


@pytest.mark.parametrize("table, stat, dof, p", [
    ([[10, 20], [30, 40]], 0.793651, 1, 0.372998),
    ([[10, 20, 30], [30, 20, 10]], 20.0, 2, 4.539993e-5),
    ([[10, 20, 30, 40], [20, 20, 20, 40]], 5.333333, 3, 0.148954),
    ([[10], [30]], 0.0, 0, 1.0),
    ([[10, 20], [0, 0]], 0.0, 0, 1.0),
])
def test_chi_square_known_tables(spark, table, stat, dof, p):
    r = independence.chi_square_tests(_cells(spark, table)).first()
    assert r["statistic"] == pytest.approx(stat, rel=1e-6, abs=1e-9)
    assert r["dof"] == dof
    assert r["p_value"] == pytest.approx(p, rel=1e-5)


def test_chi_square_tail_matches_critical_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(7.814727903251178, 3) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(9.487729036781154, 4) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0 and chi2_upper_tail(5000.0, 1) == 0.0


def test_category_dictionary_and_unseen_levels(spark):
    fit_rows = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "f string")
    dictionary = {r["level"]: r["idx"] for r in encoding.category_dictionary(fit_rows, ["f"]).collect()}
    assert dictionary == {"b": 0, "a": 1, "c": 2}
    indexer = Pipeline(stages=[StringIndexer(inputCols=["f"], outputCols=["i"], handleInvalid="keep",
                                             stringOrderType="frequencyDesc")]).fit(fit_rows)
    apply_rows = spark.createDataFrame([("a",), ("z",), (None,)], "f string")
    assert [r["i"] for r in indexer.transform(apply_rows).collect()] == [1.0, 3.0, 3.0]


def test_label_dictionary_makes_rarer_class_one_and_ties_favour_y(spark):
    rows = spark.createDataFrame([("N",), ("N",), ("Y",), (None,), ("x",)], "loan_status string")
    d = {r["loan_status"]: (r["n"], r["idx"]) for r in encoding.label_dictionary(rows).collect()}
    assert d == {"N": (2, 0), "Y": (1, 1)}
    tie = spark.createDataFrame([("N",), ("Y",)], "loan_status string")
    assert encoding.label_order(tie) == ["Y", "N"]


def test_term_buckets_are_left_closed(spark):
    df = spark.createDataFrame([(t,) for t in [149, 150, 200, 349, 350, 450, None]], "t int")
    assert [r[0] for r in df.select(term_bucket(F.col("t"))).collect()] == [0.0, 1.0, 2.0, 2.0, 3.0, 4.0, None]


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert roc_auc(df, "s", F.col("y") == 1).first()["auc"] == pytest.approx(0.875)


def test_quartiles_median_and_moments(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    q = exact_percentiles(df, "x", [0.25, 0.5, 0.75], names=["q1", "med", "q3"]).first()
    assert (q["q1"], q["med"], q["q3"]) == (1.75, 2.5, 4.75)
    shape = profile.distribution_shape(df, ["x"]).first()
    assert shape["skewness"] == pytest.approx(1.018234, rel=1e-5)
    assert shape["kurtosis"] == pytest.approx(-0.7696, rel=1e-3)
    fences = statistics.exact_fences(df, ["x"]).first()
    assert (fences["q1"], fences["q3"], fences["n_outliers"]) == (1.75, 4.75, 1)


def test_empty_measure_gives_null_fences_and_zero_outliers(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    r = statistics.exact_fences(df, ["x"]).first()
    assert r["q1"] is None and r["n_outliers"] == 0


def test_shape_is_null_for_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    r = profile.distribution_shape(df, ["x"]).first()
    assert r["n"] == 2 and r["skewness"] is None and r["kurtosis"] is None


def test_psi_is_zero_for_equal_distributions(spark):
    p = spark.createDataFrame([("a",), ("b",), (None,)], "f string")
    r = statistics.psi_by_feature(p, p, ["f"]).first()
    assert r["n_levels"] == 3 and r["psi"] == pytest.approx(0.0, abs=1e-12)
    q = spark.createDataFrame([("a",), ("a",), ("c",)], "f string")
    assert statistics.psi_by_feature(p, q, ["f"]).first()["psi"] > 0


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (" a",)], "f string")
    r = statistics.most_frequent(df, ["f"]).first()
    assert r["value"] == "a"
    assert not math.isnan(1.0)


def test_column_roles_by_type_and_distinct_count(spark):
    import datetime as dt
    # Made-up rows: a low-cardinality text column, an id-like text column, numbers and times.
    rows = [(f"id{i}", "a" if i % 2 else "A", i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(12)]
    df = spark.createDataFrame(rows, "loan_id string, flag string, amount int, at timestamp")
    roles = {r["column_name"]: (r["data_type"], r["n_distinct"], r["role"])
             for r in profile.column_roles(df, max_levels=10).collect()}
    assert roles == {"loan_id": ("string", 12, "text"), "flag": ("string", 2, "categorical"),
                     "amount": ("int", 12, "continuous"), "at": ("timestamp", 12, "temporal")}


def test_describe_orders_text_by_code_point_and_numbers_by_value(spark):
    df = spark.createDataFrame([(" Male", 9), ("male", 10), ("Male", -3), (None, None)], "g string, x int")
    r = {row["column_name"]: row for row in profile.describe_columns(df, ["g", "x"]).collect()}
    assert (r["g"]["min_text"], r["g"]["max_text"], r["g"]["mean"]) == (" Male", "male", None)
    assert (r["x"]["min_text"], r["x"]["max_text"], r["x"]["n_values"]) == ("-3", "10", 3)
    assert r["x"]["mean"] == pytest.approx(16 / 3)


def test_null_safe_join_matches_null_keys(spark):
    from lendwise.functions.columns import join_null_safe
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y int")
    assert [tuple(r) for r in join_null_safe(left, right, ["k"]).collect()] == [(None, 1, 10)]
    full = {tuple(r) for r in join_null_safe(left, right, ["k"], "full").collect()}
    assert full == {(None, 1, 10), ("a", 2, None), ("b", None, 20)}


def test_broadcast_only_below_the_row_limit(spark):
    from lendwise.functions.columns import bounded_broadcast
    small = spark.range(5)
    big = spark.range(50)
    probe = spark.range(100)
    def plan(side):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            probe.join(side, "id").explain(extended=True)
        return text.getvalue().lower()

    assert "broadcast" in plan(bounded_broadcast(small, 10))
    assert "strategy=broadcast" not in plan(bounded_broadcast(big, 10))
