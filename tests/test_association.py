"""Exact tests and steady ranges against full enumeration on small tables."""

import itertools
import math
import random

from pyspark.sql import functions as F

from lendwise.functions import exact_test
from lendwise.operators.joint_outliers import joint_outliers, tightest_half
from lendwise.operators.steady_bins import information, steady_bins, steady_ranges


def enumerated(first, second):
    sizes = [a + b for a, b in zip(first, second)]
    n, r = sum(sizes), sum(first)

    def statistic(counts):
        expected = [(s * r / n, s * (n - r) / n) for s in sizes]
        return sum((x - e) ** 2 / e + (s - x - f) ** 2 / f for x, s, (e, f) in zip(counts, sizes, expected) if s)

    limit = statistic(first) * (1 - 1e-9)
    tables = [t for t in itertools.product(*(range(s + 1) for s in sizes)) if sum(t) == r]
    ways = {t: math.prod(map(math.comb, sizes, t)) for t in tables}
    return statistic(first), sum(w for t, w in ways.items() if statistic(t) >= limit) / math.comb(n, r)


def test_exact_p_values_match_enumeration():
    r = random.Random(4)
    for _ in range(150):
        first, second = ([r.randrange(7) for _ in range(r.choice([2, 3, 4]))] for _ in "ab")
        second = (second + [0, 0, 0])[:len(first)]
        if sum(first) and sum(second) and sum(a + b > 0 for a, b in zip(first, second)) > 1:
            _, statistic, p = exact_test.exact_independence(first, second)
            assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip((statistic, p), enumerated(first, second)))
    assert math.isclose(exact_test.exact_independence([3, 0], [0, 3])[2], 0.1)
    assert exact_test.exact_independence([5, 2], [0, 0]) == (2.0, 0.0, 1.0)


def test_drawn_tables_agree_with_all_tables(monkeypatch):
    table = [30, 20, 9, 3], [10, 15, 9, 6]
    exact = exact_test.exact_independence(*table)[2]
    monkeypatch.setattr(exact_test, "MOST_TABLES", 10)
    assert abs(exact_test.exact_independence(*table)[2] - exact) < 0.004


def test_large_tables_near_the_chi_square_value():
    from lendwise.functions.chisq import chi2_upper_tail
    _, statistic, p = exact_test.exact_independence([30_000, 20_150, 9_000, 400], [10_000, 6_500, 3_100, 120])
    assert abs(p - chi2_upper_tail(statistic, 3)) < 0.004


def test_no_choice_of_ranges_is_better():
    r = random.Random(5)
    for _ in range(60):
        cells = [(n := r.randrange(1, 40), r.randrange(n + 1)) for _ in range(r.randrange(1, 9))]
        all_n, all_y = (sum(c[i] for c in cells) for i in (0, 1))
        best = -1.0
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(cells)), k) for k in range(len(cells))):
            parts = [cells[i:j] for i, j in zip((0, *cuts), (*cuts, len(cells)))]
            sums = [tuple(sum(c[i] for c in part) for i in (0, 1)) for part in parts]
            rates = [y / n for n, y in sums]
            steps = list(zip(rates, rates[1:]))
            if all(a < b for a, b in steps) or all(a > b for a, b in steps):
                best = max(best, sum(information(n, y, all_n, all_y) for n, y in sums))
        assert math.isclose(steady_ranges(cells)[0], best, rel_tol=1e-9, abs_tol=1e-12)


def test_ranges_cut_at_ranks_and_keep_equal_values_together(spark):
    r = random.Random(6)
    rows = [(v := r.choice([0, 0, 0, 5, 7, 11, r.randrange(100)]), r.random() < v / 100, None) for _ in range(700)] + [(None, True, None)]
    found = steady_bins(spark.createDataFrame(rows, "m int, y boolean, empty int"), ["m", "empty"], F.col("y")).collect()
    values = sorted(v for v, *_ in rows if v is not None)
    cuts = {values[math.ceil(len(values) * i / 20) - 1] for i in range(1, 20)} - {values[-1]}
    assert {b["high"] for b in found} - {None} <= cuts and {b["column_name"] for b in found} == {"m"}
    for b in found:
        own = [y for v, y, _ in rows if v is not None and (b["low"] is None or v > b["low"]) and (b["high"] is None or v <= b["high"])]
        assert (b["n"], b["n_approved"]) == (len(own), sum(own))
    assert sum(b["n"] for b in found) == len(values)


def test_planted_pairs_are_found_though_no_single_fence_does(spark):
    import numpy as np
    r = np.random.default_rng(8)
    usual = r.multivariate_normal([10, 20], [[4, 3.6], [3.6, 4]], 3000)
    planted = r.normal([12.4, 17.6], 0.2, (60, 2))
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate([*usual, *planted])] + [(9999, None, 1.0)]
    found = {f["id"]: f for f in joint_outliers(spark.createDataFrame(rows, "id int, x double, y double"), "x", "y").collect()}
    assert set(range(3000, 3060)) <= set(found) and len(found) < 80
    assert not any(found[i]["outside_fence"] for i in range(3000, 3060))
    scaled = spark.createDataFrame([(i, a and a * 7, b) for i, a, b in rows], "id int, x double, y double")
    again = {f["id"]: f["distance"] for f in joint_outliers(scaled, "x", "y").collect()}
    assert all(math.isclose(again[i], f["distance"], rel_tol=0.02) for i, f in found.items() if f["distance"] > 15)


def test_tightest_half_matches_enumeration(spark):
    import numpy as np
    r = np.random.default_rng(9)
    for size in (7, 10):
        points = r.normal(0, 1, (size, 2)) * [1, 3] + r.choice([0, 6], (size, 1))
        least = min(np.linalg.det(np.cov(points[list(own)].T, bias=True)) for own in itertools.combinations(range(size), -(-size // 2)))
        _, covariance = tightest_half(spark.createDataFrame(points.tolist(), "x double, y double"), "x", "y")
        assert np.linalg.det(covariance) <= least * 1.01
    line = spark.createDataFrame([(float(i), 2.0 * i) for i in range(20)], "x double, y double")
    assert joint_outliers(line, "x", "y").count() == 0
