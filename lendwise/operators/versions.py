"""Repeats and versions of keyed rows: latest version, duplicate audits, change history.

A key plus its version timestamp fixes a whole row, so the latest version per
key is a map-side combined ``max_by`` aggregation instead of a sort of each key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import bounded_broadcast
from lendwise.workspace import materialize


def latest_by_key(df: DataFrame, key: str | Sequence[str], version_col: str,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """The row with the greatest ``version_col`` per key, all columns unchanged.

    ``extra`` adds per-key aggregates (for example a version count).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), F.col(version_col)).alias("_latest")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others], *(extra or {}).keys()) \
        .select(*df.columns, *(extra or {}).keys())


def duplicate_audit(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct rows (over all columns, NULLs equal), repeats, keys and
    keys with more than one distinct row, as one row for ``table_name``."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                             F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("n_multi_version_loans"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "n_distinct_rows",
             (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
             "n_loans", "n_multi_version_loans")


def _changed(col: str) -> Column:
    """More than one distinct value in a group, NULL counting as a value (O(1) state)."""
    c = F.col(col)
    return (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))


def version_changes(df: DataFrame, key: str, version_col: str, watched: Sequence[str]) -> DataFrame:
    """Keys with at least two distinct versions, their span and which watched columns changed.

    Versions are distinct rows; ``(key, version_col)`` fixes a row, so only the
    watched columns are carried into the (hash-aggregated) deduplication.
    """
    versions = df.select(key, version_col, *watched).distinct()
    stats = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(version_col).alias(f"first_{version_col}"),
        F.max(version_col).alias(f"last_{version_col}"),
        *[F.coalesce(_changed(c), F.lit(False)).alias(f"{c}_changed") for c in watched])
    return stats.where(F.col("n_versions") >= 2)


def status_changes(df: DataFrame, key: str, order_col: str, status_col: str,
                   heavy_rows: int = 1_000_000, n_ranges: int = 64) -> DataFrame:
    """Per key, the number of consecutive distinct rows (in ``order_col`` order)
    whose status differs, with first and final status; keys with a change only.

    Each key's rows are ordered in a window.  A key with more than
    ``heavy_rows`` rows is first cut into ``n_ranges`` ranges of
    ``order_col`` at approximate quantiles, so its rows are ordered by many
    tasks; the ranges are then stitched together by comparing each range's
    first status with the previous range's last one (at most ``n_ranges``
    rows per key).
    """
    rows = materialize(df.select(key, order_col, status_col).distinct())
    t = F.unix_micros(F.col(order_col)).cast("double")
    heavy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(heavy_rows))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = (rows.join(heavy.select(key), key, "left_semi").groupBy(key)
            .agg(F.percentile_approx(t, probs, 4 * n_ranges).alias("_cuts")))
    ranged = (rows.join(bounded_broadcast(cuts, 100_000), key, "left")
              .withColumn("_range", F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c < t)), F.lit(0)))
              .drop("_cuts"))
    in_range = Window.partitionBy(key, "_range").orderBy(order_col)
    flagged = ranged.select(key, "_range", order_col, status_col,
                            (~F.lag(status_col).over(in_range).eqNullSafe(F.col(status_col))
                             & F.lag(order_col).over(in_range).isNotNull()).cast("int").alias("_chg"))
    per_range = flagged.groupBy(key, "_range").agg(
        F.sum("_chg").alias("_inner"),
        F.min_by(status_col, order_col).alias("_first"),
        F.max_by(status_col, order_col).alias("_last"))
    across = Window.partitionBy(key).orderBy("_range")
    stitched = per_range.select(
        key, "_range", "_inner", "_first", "_last",
        F.when(F.lag("_range").over(across).isNotNull()
               & ~F.lag("_last").over(across).eqNullSafe(F.col("_first")), 1).otherwise(0).alias("_edge"))
    return (stitched.groupBy(key).agg(
        F.min_by("_first", "_range").alias("first_status"),
        F.max_by("_last", "_range").alias("final_status"),
        (F.sum("_inner") + F.sum("_edge")).cast("int").alias("n_changes"))
        .where(F.col("n_changes") >= 1))
