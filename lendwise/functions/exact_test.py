"""Exact test of independence for a table of two outcomes by a few levels.

With all totals fixed and no relation, the counts of the first outcome follow a multivariate
hypergeometric distribution.  The p-value adds up the probability of every table whose chi-square
statistic is at least the observed one.  Counts too far from their mean to matter (below 1e-14) are
left out, which keeps large tables small; where there are still too many tables, random ones are
drawn instead.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, as the chi-square functions are.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tables that are added up one by one, and tables drawn where there are more (standard error below 0.0008).
MOST_TABLES, DRAWN = 2_000_000, 400_000


def _log_choose(n: int, x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in x.tolist()])


def exact_independence(first: list[int], second: list[int]) -> tuple[float, float, float]:
    """Smallest expected count, chi-square statistic and exact p-value of a table given by the counts of
    both outcomes for each level.  Levels and outcomes without rows are left out; with a single one
    left the statistic is 0 and the p-value 1."""
    levels = sorted(((a, a + b) for a, b in zip(first, second) if a + b), key=lambda level: level[1])
    counts, sizes = (np.array(part, float) for part in zip(*levels))
    total, chosen = sizes.sum(), counts.sum()
    share = chosen / total
    least = float(sizes[0] * min(s for s in (share, 1 - share) if s > 0))
    if len(levels) == 1 or share in (0, 1):
        return least, 0.0, 1.0

    def distance(x: np.ndarray, size: float) -> np.ndarray:
        return (x - size * share) ** 2 / size

    scale = 1 / (share * (1 - share))
    observed = distance(counts, sizes).sum()
    enough = observed * (1 - 1e-9) - 1e-12
    ranges = []
    for size in sizes[:-1]:
        spread = 8 * math.sqrt(size * share * (1 - share)) + 8
        ranges.append(np.arange(max(0, chosen - (total - size), math.floor(size * share - spread)), min(size, chosen, math.ceil(size * share + spread)) + 1))
    if math.prod(map(len, ranges)) > MOST_TABLES:
        drawn = np.random.default_rng(17).multivariate_hypergeometric(sizes.astype(np.int64), int(chosen), DRAWN, method="marginals")
        return least, float(observed * scale), float((distance(drawn, sizes).sum(axis=1) >= enough).mean())
    taken, logs, far = np.zeros(1), np.zeros(1), np.zeros(1)
    for x, size in zip(ranges, sizes):
        taken = np.add.outer(taken, x).ravel()
        logs = np.add.outer(logs, _log_choose(int(size), x)).ravel()
        far = np.add.outer(far, distance(x, size)).ravel()
    rest, size = chosen - taken, sizes[-1]
    possible = (rest >= 0) & (rest <= size)
    rest, logs, far = rest[possible], logs[possible], far[possible]
    values, place = np.unique(rest, return_inverse=True)
    logs = logs + _log_choose(int(size), values)[place] - _log_choose(int(total), np.array([chosen]))
    return least, float(observed * scale), float(min(1.0, np.exp(logs[far + distance(rest, size) >= enough]).sum()))


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in ("min_expected", "statistic", "p_value")]))
def exact_test(first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Column form of ``exact_independence``: one row for each test."""
    return pd.DataFrame([exact_independence(list(a), list(b)) for a, b in zip(first, second)],
                        columns=["min_expected", "statistic", "p_value"])
