"""Correlation, heavy hitters, quantile fences, fill constants and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.ranking import exact_percentiles, percentiles_from_counts
from lendwise.workspace import materialize


def _pairs(cols: Sequence[str], ordered: bool) -> list[tuple[str, str]]:
    if ordered:
        return [(a, b) for a in cols for b in cols]
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def correlation_matrix(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (),
                       ordered: bool = True, with_n: bool = False) -> DataFrame:
    """Pearson correlations in one pass, as a long table ``(col_a, col_b, r)``.

    ``ordered`` gives every ordered pair with the diagonal; otherwise the
    unordered pairs, ``col_a`` before ``col_b`` in ``cols`` order.  ``r`` is
    NULL when either column is constant (or has fewer than two values) and is
    clamped to [-1, 1] against rounding.  Rows with a NULL in a pair are left
    out of that pair.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    pairs = _pairs(cols, ordered)
    for a, b in pairs:
        if a <= b or not ordered:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()  # deviations and covariance over the same rows
            aggs += [F.stddev_samp(F.when(both, x)).alias(f"_x__{a}__{b}"), F.stddev_samp(F.when(both, y)).alias(f"_y__{a}__{b}"),
                     F.covar_samp(x, y).alias(f"_cov__{a}__{b}")]
    wide = df.groupBy(*group_cols).agg(*aggs)
    structs = []
    for a, b in pairs:
        x, y = (a, b) if (a <= b or not ordered) else (b, a)
        sd = F.col(f"_x__{x}__{y}") * F.col(f"_y__{x}__{y}")
        r = F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"_cov__{x}__{y}") / sd))
        r = F.when(sd > 0, r)
        parts = [F.lit(a).alias("col_a"), F.lit(b).alias("col_b")]
        if with_n:
            parts.append(F.col("_n").cast("bigint").alias("n"))
        parts.append(r.cast("double").alias("r"))
        structs.append(F.struct(*parts))
    return wide.select(*group_cols, F.explode(F.array(*structs)).alias("_r")).select(*group_cols, "_r.*")


def _measures_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*structs)).alias("_m")).select("_m.*")


def frequent_values(df: DataFrame, cols: Sequence[str], support: float = 0.5) -> DataFrame:
    """Exact heavy hitters: values whose count exceeds ``support`` x all rows (NULL rows included).

    The row count is one cheap count; the value counts are one map-side
    combined aggregation.
    """
    threshold = float(support) * df.count()
    counts = (_measures_long(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") > F.lit(threshold))
            .select("column_name", "value", F.col("n").cast("bigint").alias("n")))


def approx_frequent_values(df: DataFrame, cols: Sequence[str], support: float = 0.5) -> DataFrame:
    """One-pass heavy-hitter candidates (Karp-Schenker-Papadimitriou, as in
    ``DataFrame.stat.freqItems``): no value above ``support`` is missed, false
    positives are possible, at most ``1/support`` candidates per column."""
    items = df.select(*cols).stat.freqItems(list(cols), support)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}_freqItems`").alias("_vals")) for c in cols]
    return (items.select(F.explode(F.array(*structs)).alias("_m"))
            .select("_m.column_name", F.explode("_m._vals").alias("value"))
            .where(F.col("value").isNotNull()))


def exact_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Tukey fences from exact quartiles and the exact count of values outside them.

    Both steps read one table of distinct values with their counts, so the
    rows are scanned and shuffled once.
    """
    counts = materialize(_measures_long(df, cols).where(F.col("value").isNotNull())
                         .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    quart = percentiles_from_counts(counts, "value", "n", [0.25, 0.75], ["column_name"], ["q1", "q3"])
    return _fences(counts, quart, cols, k)


def approx_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Tukey fences from approximate quartiles (rank error about 1/accuracy)."""
    long = _measures_long(df, cols)
    quart = (long.groupBy("column_name")
             .agg(F.percentile_approx(F.col("value"), [0.25, 0.75], accuracy).alias("_q"))
             .select("column_name", F.col("_q")[0].cast("double").alias("q1"),
                     F.col("_q")[1].cast("double").alias("q3")))
    return _fences(long.withColumn("n", F.lit(1)), quart, cols, k)


def _fences(counts: DataFrame, quart: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    """Fences from quartiles; outliers summed from ``(column_name, value, n)`` rows."""
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("column_name", "q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("low"),
                          (F.col("q3") + F.lit(k) * iqr).alias("high"))
    spine = counts.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    fences = spine.join(fences, "column_name", "left")
    x = F.col("value").cast("double")
    outliers = (counts.join(F.broadcast(fences), "column_name")
                .groupBy("column_name")
                .agg(F.sum(F.when((x < F.col("low")) | (x > F.col("high")), F.col("n")).otherwise(0))
                     .alias("n_outliers")))
    return (fences.join(outliers, "column_name", "left")
            .select("column_name", "q1", "q3", "low", "high",
                    F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers")))


def most_frequent(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column as ``(column_name, value)``; ties
    go to the smallest value.  Values are compared in the column's own type."""
    counts = (_measures_long(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("value"))


def psi_by_feature(expected: DataFrame, actual: DataFrame, features: Sequence[str],
                   smoothing: float = 0.5) -> DataFrame:
    """Population stability index of each feature's levels between two tables.

    Levels are the raw values as text, NULL a level of its own.  With ``L``
    levels seen in either table, a level's share in a table is
    ``(count + s) / (rows + s * L)``, and ``psi = sum (q - p) * ln(q / p)``.
    Both tables are read in one pass; the per-feature totals are windows over
    the table of distinct levels, so features should be categorical.
    """
    def tagged(df: DataFrame, side: str) -> DataFrame:
        structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features]
        return df.select(F.lit(side).alias("_side"), F.explode(F.array(*structs)).alias("_f")).select(
            "_side", "_f.feature", "_f.level")

    both = tagged(expected, "p").unionByName(tagged(actual, "q"))
    counts = both.groupBy("feature", "level").agg(
        F.count_if(F.col("_side") == "p").alias("cp"), F.count_if(F.col("_side") == "q").alias("cq"))
    per = Window.partitionBy("feature")
    s = F.lit(float(smoothing))
    with_tot = counts.select(
        "feature", "cp", "cq", F.count(F.lit(1)).over(per).alias("L"),
        F.sum("cp").over(per).alias("np"), F.sum("cq").over(per).alias("nq"))
    p = (F.col("cp") + s) / (F.col("np") + s * F.col("L"))
    q = (F.col("cq") + s) / (F.col("nq") + s * F.col("L"))
    return with_tot.groupBy("feature").agg(
        F.max("L").cast("int").alias("n_levels"), F.sum((q - p) * F.log(q / p)).alias("psi"))


def fill_values(df: DataFrame, text_cols: Sequence[str], mode_cols: Sequence[str],
                median_cols: Sequence[str]) -> DataFrame:
    """Data-driven fill constants ``(column_name, fill_text, fill_number)``.

    Text columns get their most frequent value (ties: smallest by code point),
    ``mode_cols`` their most frequent number (ties: smaller), ``median_cols``
    their exact median.  A column without values gets NULLs.
    """
    parts = []
    if text_cols:
        parts.append(most_frequent(df, text_cols).select(
            "column_name", F.col("value").cast("string").alias("fill_text"),
            F.lit(None).cast("double").alias("fill_number")))
    if mode_cols:
        parts.append(most_frequent(df, mode_cols).select(
            "column_name", F.lit(None).cast("string").alias("fill_text"),
            F.col("value").cast("double").alias("fill_number")))
    if median_cols:
        med = exact_percentiles(_measures_long(df, median_cols), "value", [0.5], ["column_name"], ["median"])
        parts.append(med.select("column_name", F.lit(None).cast("string").alias("fill_text"),
                                F.col("median").alias("fill_number")))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    names = [*text_cols, *mode_cols, *median_cols]
    spine = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return spine.join(found, "column_name", "left")
