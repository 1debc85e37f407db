"""Contingency tables and Pearson chi-square tests of independence.

All features are tested from one pass over the rows: they are unpivoted to
``(feature, level)`` with the outcome, filtered to the listed levels, and
counted into a wide table with one row per feature and level and one count
column per outcome (map-side combined; an empty cell is simply 0).
Everything after that works on this small table with windows over each test,
so neither the number of features nor the size of the input adds passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.chisq import chi2_p_value
from lendwise.functions.columns import join_null_safe
from lendwise.spec import LABEL, OUTCOMES


def long_levels(df: DataFrame, features: Sequence[str], label: str = LABEL,
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``features`` to ``(*keep, feature, level, <label>)`` with the level as text."""
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features]
    return (df.select(*keep, F.col(label), F.explode(F.array(*structs)).alias("_f"))
            .select(*keep, "_f.feature", "_f.level", F.col(label)))


def count_column(outcome: str) -> str:
    return f"n__{outcome}"


def outcome_table(df: DataFrame, levels: Mapping[str, Sequence[str] | None], label: str = LABEL,
                  outcomes: Sequence[str] = OUTCOMES, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group, feature, level, n__<outcome>...)``: rows per level and outcome.

    ``levels`` maps each feature to the values kept (compared exactly, as
    text); ``None`` keeps every non-NULL value.  Rows whose label is not one of
    ``outcomes`` are dropped; only levels with at least one row appear.
    """
    rows = long_levels(df.where(F.col(label).isin(*outcomes)), list(levels), label, keep=group_cols)
    keep = None
    for f, lv in levels.items():
        cond = (F.col("feature") == F.lit(f)) & (
            F.col("level").isin(*lv) if lv is not None else F.col("level").isNotNull())
        keep = cond if keep is None else keep | cond
    return (rows.where(keep).groupBy(*group_cols, "feature", "level")
            .agg(*[F.count_if(F.col(label) == F.lit(o)).alias(count_column(o)) for o in outcomes]))


def contingency_long(table: DataFrame, label: str = LABEL, outcomes: Sequence[str] = OUTCOMES,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """The wide table as ``(*group, feature, level, <label>, n)``, every outcome listed (0 for empty)."""
    structs = [F.struct(F.lit(o).alias(label), F.col(count_column(o)).cast("bigint").alias("n")) for o in outcomes]
    return (table.select(*group_cols, "feature", "level", F.explode(F.array(*structs)).alias("_c"))
            .select(*group_cols, "feature", "level", f"_c.{label}", "_c.n"))


def chi_square_tests(table: DataFrame, outcomes: Sequence[str] = OUTCOMES, group_cols: Sequence[str] = (),
                     features: Sequence[str] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Pearson chi-square test per feature (and group) from an :func:`outcome_table`.

    Levels and outcomes without rows are dropped; empty cells count 0; no
    continuity correction.  Returns ``(*group, feature, n, statistic, dof,
    p_value)``; a test left with a single level or outcome is degenerate:
    statistic 0, dof 0, p_value 1.  With ``features`` (and ``groups``, one row
    per group) every feature of every group gets a row, a test without rows
    counting as degenerate with n 0.
    """
    keys = [*group_cols, "feature"]
    per_test = Window.partitionBy(*keys)
    cols = [count_column(o) for o in outcomes]
    row_total = sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("double")
    margins = table.select(
        *keys, *[F.col(c).cast("double").alias(c) for c in cols], row_total.alias("_row"),
        *[F.sum(c).over(per_test).cast("double").alias(f"_col{i}") for i, c in enumerate(cols)],
        F.sum(row_total).over(per_test).alias("_n"))
    terms = []
    for i, c in enumerate(cols):
        expected = F.col("_row") * F.col(f"_col{i}") / F.col("_n")
        terms.append(F.when(F.col(f"_col{i}") > 0, (F.col(c) - expected) * (F.col(c) - expected) / expected)
                     .otherwise(F.lit(0.0)))
    stat_row = sum(terms[1:], terms[0])
    outcomes_seen = sum((F.max((F.col(f"_col{i}") > 0).cast("int")) for i in range(1, len(cols))),
                        F.max((F.col("_col0") > 0).cast("int")))
    tests = margins.groupBy(*keys).agg(
        F.max("_n").cast("bigint").alias("n"), F.sum(stat_row).alias("_stat"),
        F.count(F.lit(1)).alias("_levels"), outcomes_seen.alias("_outcomes"))
    dof = ((F.col("_levels") - 1) * (F.col("_outcomes") - 1)).cast("int")
    statistic = F.when(dof > 0, F.greatest(F.col("_stat"), F.lit(0.0))).otherwise(F.lit(0.0))
    tests = (tests.select(*keys, "n", statistic.alias("statistic"), dof.alias("dof"))
             .withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof"))))
    if features is None:
        return tests
    names = F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    if group_cols:
        spine = groups.select(*group_cols, names)
    else:
        spine = table.sparkSession.range(1).select(names)
    return (join_null_safe(spine, tests, keys, "left")
            .select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("statistic"), F.lit(0.0)).alias("statistic"),
                    F.coalesce(F.col("dof"), F.lit(0)).cast("int").alias("dof"),
                    F.coalesce(F.col("p_value"), F.lit(1.0)).alias("p_value")))


def contingency_wide(df: DataFrame, feature: str, levels: Sequence[str], label: str = LABEL,
                     outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Outcome by level as a wide table, one count column per listed level.

    Every listed outcome has a row, and empty cells are 0, never NULL.
    """
    kept = df.where(F.col(label).isin(*outcomes))
    counts = kept.groupBy(label).pivot(feature, list(levels)).count()
    spine = df.sparkSession.createDataFrame([(o,) for o in outcomes], f"{label} string")
    out = spine.join(counts, label, "left")
    return out.select(label, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias(lv) for lv in levels])
