"""Upper-tail probability of the chi-square distribution with integer degrees of freedom.

For integer ``k`` the survival function has a finite closed form: with ``h = x/2``,
an even ``k`` gives ``sum_{j<k/2} exp(-h) h^j / j!`` and an odd ``k`` gives
``erfc(sqrt(h)) + sum_{j<(k-1)/2} exp(-h) h^(j+1/2) / Gamma(j+3/2)``.  Terms are
summed in log space so large statistics underflow cleanly to 0.  Spark SQL has
no ``erfc`` or log-gamma, so the column form is a vectorised pandas UDF applied
to one row per test.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task instead of importing it on executors,
# so the tests run wherever Python workers start, with or without lendwise installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_upper_tail(x: float | None, dof: int | None) -> float | None:
    """P(X >= x) for X chi-square with ``dof`` degrees; 1 when ``x`` or ``dof`` is 0."""
    if x is None or dof is None or (isinstance(x, float) and math.isnan(x)):
        return None
    dof = int(dof)
    if dof <= 0 or x <= 0:
        return 1.0
    h = x / 2.0
    log_h = math.log(h)
    if dof % 2 == 0:
        total = sum(math.exp(-h + j * log_h - math.lgamma(j + 1)) for j in range(dof // 2))
    else:
        total = math.erfc(math.sqrt(h)) + sum(
            math.exp(-h + (j + 0.5) * log_h - math.lgamma(j + 1.5)) for j in range((dof - 1) // 2))
    return min(1.0, max(0.0, total))


@F.pandas_udf(T.DoubleType())
def _chi2_upper_tail_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    values = [chi2_upper_tail(None if pd.isna(a) else float(a), None if pd.isna(b) else int(b))
              for a, b in zip(x, dof)]
    return pd.Series(values, dtype="float64")


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Column form of :func:`chi2_upper_tail`."""
    return _chi2_upper_tail_udf(statistic.cast("double"), dof.cast("int"))
