"""Exact order statistics without sending a group to one task.

Exact medians, percentiles and ROC AUC need, for every distinct value, the
weight of all smaller values in its group.  A window ordered over a whole group
would put that group in one task, which fails when one group holds a third of
the rows.  Instead:

1. collapse rows to distinct ``(group, value)`` with their weights (map-side
   combined, so a hot value costs one row);
2. cut each group's distinct values into ``n_buckets`` ranges at approximate
   quantiles (the cut points are a small table per group);
3. total the weights per bucket, and take running totals over buckets (a table
   of groups x buckets rows);
4. finish with a running total inside each bucket, which Spark spreads over
   tasks by ``(group, bucket)``.

Step 2 only balances the work; the result is exact whatever the cut points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import join_null_safe
from lendwise.workspace import materialize

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 1024
MAX_BROADCAST_GROUPS = 10_000


def bucket_count(n_rows: int) -> int:
    """Ranges to cut a table of ``n_rows`` distinct values into: a power of two
    giving about a million values per range, at least 8 and at most 1024."""
    want = max(1, math.ceil(n_rows / ROWS_PER_BUCKET))
    return min(MAX_BUCKETS, max(MIN_BUCKETS, 1 << (want - 1).bit_length()))


def cuts_below(cuts: Column, value: Column, n_cuts: int) -> Column:
    """How many of ``n_cuts`` ascending cut points lie strictly below ``value``.

    A balanced binary search written as nested conditions: about log2(n_cuts)
    comparisons per row, all in generated code.
    """
    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(cuts.getItem(mid) < value, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, n_cuts)


def weights_before(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                   weight_cols: Sequence[str], n_buckets: int | None = None) -> DataFrame:
    """Add ``<w>_before`` (weight of strictly smaller values in the group) and
    ``<w>_group`` (group total) for each weight column.

    ``counts`` must already hold one row per ``(group, value)``; ``value_col``
    must be orderable and non-NULL.  It is materialised once (it is read by
    the cut points, the bucket totals and the final pass); by default its size
    sets the number of ranges (see :func:`bucket_count`).
    """
    group_cols = list(group_cols)
    counts = materialize(counts)
    n_buckets = n_buckets or bucket_count(counts.count())
    original = counts.columns
    single = not group_cols
    if single:
        counts = counts.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = counts.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col), probs, 4 * n_buckets).alias("_cuts"))
    # One row per group.  Broadcast it when there are few groups (always without groups,
    # where the constant join key would otherwise meet in one task), so a hot group's
    # values are never shuffled together just to look up its cut points.
    cuts = materialize(cuts)
    if single or cuts.count() <= MAX_BROADCAST_GROUPS:
        cuts = F.broadcast(cuts)
    bucketed = join_null_safe(counts, cuts, group_cols, "inner")
    bucketed = bucketed.withColumn(
        "_bucket", cuts_below(F.col("_cuts"), F.col(value_col), n_buckets - 1)).drop("_cuts")

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(w).alias(f"_btot_{w}") for w in weight_cols])
    over_buckets = Window.partitionBy(*group_cols).orderBy("_bucket")
    totals = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_btot_{w}").over(
            over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_boff_{w}")
          for w in weight_cols],
        *[F.sum(f"_btot_{w}").over(Window.partitionBy(*group_cols)).alias(f"{w}_group")
          for w in weight_cols],
    )
    joined = join_null_safe(bucketed, totals, group_cols + ["_bucket"], "inner")
    in_bucket = (Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
                 .rowsBetween(Window.unboundedPreceding, -1))
    return joined.select(
        *original,
        *[(F.col(f"_boff_{w}") + F.coalesce(F.sum(w).over(in_bucket), F.lit(0))).alias(f"{w}_before")
          for w in weight_cols],
        *[F.col(f"{w}_group") for w in weight_cols],
    )


def exact_percentiles(df: DataFrame, value_col: str, probs: Sequence[float],
                      group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                      n_buckets: int | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks.

    The percentile ``p`` of ``n`` sorted non-NULL values sits at position
    ``p * (n - 1)`` counted from 0.  Returns one row per group (groups with no
    value are absent) with ``n`` and one double column per probability.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    return percentiles_from_counts(counts, value_col, "_cnt", probs, group_cols, names, n_buckets)


def percentiles_from_counts(counts: DataFrame, value_col: str, count_col: str, probs: Sequence[float],
                            group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                            n_buckets: int | None = None) -> DataFrame:
    """:func:`exact_percentiles` from a table of distinct non-NULL values and their counts."""
    group_cols = list(group_cols)
    names = list(names) if names else [f"p{int(round(p * 100))}" for p in probs]
    counts = counts.select(*group_cols, value_col, F.col(count_col).alias("_cnt"))
    ranked = weights_before(counts, group_cols, value_col, ["_cnt"], n_buckets)
    n = F.col("_cnt_group")
    before = F.col("_cnt_before")
    aggs = [F.max(n).alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (n - 1).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (before <= rank) & (rank < before + F.col("_cnt"))
            aggs.append(F.max(F.when(hit, F.col(value_col).cast("double"))).alias(f"_{name}_{side}"))
        aggs.append(F.max(pos).alias(f"_{name}_pos"))
    stats = ranked.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, F.col("n").cast("bigint").alias("n")]
    for name in names:
        lo, hi, pos = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_pos")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return stats.select(*out)


def roc_auc(df: DataFrame, score_col: str, positive: F.Column, group_cols: Sequence[str] = (),
            n_buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative),
    ties counting one half.  Rows with a NULL score are left out.

    Returns ``group_cols``, ``n_pos``, ``n_neg`` and ``auc`` (NULL when either
    class is empty).
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(score_col).isNotNull())
              .select(*group_cols, F.col(score_col).cast("double").alias("_score"),
                      positive.cast("int").alias("_pos"))
              .groupBy(*group_cols, "_score")
              .agg(F.sum("_pos").alias("_p"), F.sum(1 - F.col("_pos")).alias("_n")))
    ranked = weights_before(counts, group_cols, "_score", ["_p", "_n"], n_buckets)
    wins = F.col("_p").cast("double") * (F.col("_n_before").cast("double") + F.col("_n").cast("double") / 2)
    stats = ranked.groupBy(*group_cols).agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("n_pos"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n_neg"), F.sum(wins).alias("_wins"))
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return stats.select(
        *group_cols, F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when(denom > 0, F.col("_wins") / denom).alias("auc"))
