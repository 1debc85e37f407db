"""Exploration of the labelled table and of the applications awaiting a decision."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import join_null_safe, preset_fill_columns, utc_date
from lendwise.operators import profile, statistics
from lendwise.operators.daily_profile import profile_by_month, store_daily_summaries
from lendwise.operators.ranking import exact_percentiles
from lendwise.sources.tables import read_table, table_path
from lendwise.spec import (APPLICATION_FIELDS, LABEL, MEASURES, MONEY_MEASURES, PRESET,
                           TEXT_CATEGORIES)
from lendwise.workspace import fresh_path

log = logging.getLogger(__name__)

APPLICATION_COLUMNS = ["loan_id", *APPLICATION_FIELDS, LABEL]
"""The thirteen columns from loan_id to loan_status."""


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def exploration_filled(df: DataFrame) -> DataFrame:
    """The four measures as doubles with the exploration fill applied."""
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                       for c, v in PRESET.exploration_fill.items()])


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and types of the stored labelled table; fails if they are not those it
    is read with."""
    stored = spark.read.parquet(table_path(data_dir, "loan_applications"))
    declared = applications(spark, data_dir)
    found, wanted = ([(f.name, f.dataType.simpleString()) for f in df.schema.fields] for df in (stored, declared))
    if found != wanted:
        differing = sorted(set(found) ^ set(wanted)) or "their order"
        raise ValueError(f"the stored columns of loan_applications differ from the declared ones: {differing}")
    return profile.schema_report(spark, stored)


def incremental_profile_job(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """The profile of the growing labelled table at the end of each month, from one stored summary per
    day of arrival.

    ``summaries`` is the folder of a profile to go on with; days that are in the table again replace
    their summaries there.
    """
    summaries = summaries or fresh_path(spark, "incremental_profile_job")
    rows = applications(spark, data_dir)
    arrived = rows.select(*APPLICATION_COLUMNS, utc_date(F.col("received_at"), spark).alias("arrived"))
    store_daily_summaries(arrived, "arrived", APPLICATION_COLUMNS, summaries)
    return profile_by_month(spark, summaries)


def preview_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 labelled rows in arrival order (received_at, then loan_id)."""
    df = applications(spark, data_dir).select(*APPLICATION_COLUMNS, "received_at")
    return profile.preview(df, 20, ["received_at", "loan_id"])


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column, raw and after the preset fill, in one pass."""
    df = applications(spark, data_dir)
    return profile.missing_counts(df, df.columns, "raw", filled=preset_fill_columns(PRESET))


def incomplete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows lacking at least one application field, with how many they lack."""
    return profile.incomplete_rows(applications(spark, data_dir), APPLICATION_FIELDS,
                                   ["loan_id", "received_at"])


def missing_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of missing fields (application fields and the label)."""
    return profile.missing_patterns(applications(spark, data_dir), [*APPLICATION_FIELDS, LABEL])


def monthly_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per table, month of submission and field."""
    tables = {"loan_applications": applications(spark, data_dir),
              "score_requests": score_requests(spark, data_dir)}
    return profile.monthly_missing_rates(spark, tables, [*APPLICATION_FIELDS, "branch_id"])


def describe_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, deviation and extremes of each application column awaiting decision."""
    return profile.describe_columns(score_requests(spark, data_dir), ["loan_id", *APPLICATION_FIELDS])


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical or continuous (or temporal, text) by type and exact distinct count."""
    return profile.column_roles(applications(spark, data_dir), max_levels=10)


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap distinct estimates per column, to flag id-like columns."""
    return profile.approx_distinct_levels(applications(spark, data_dir))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of the four measures."""
    return profile.distribution_shape(applications(spark, data_dir), MEASURES)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-quartile Tukey fences and outlier counts of the money measures."""
    return statistics.exact_fences(applications(spark, data_dir), MONEY_MEASURES)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate-quartile Tukey fences, for full-scale tables."""
    return statistics.approx_fences(applications(spark, data_dir), MONEY_MEASURES)


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure values filling more than half of all rows, by exact count."""
    return statistics.frequent_values(applications(spark, data_dir), MEASURES, 0.5)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass heavy-hitter candidates of the measures (no misses, some false positives)."""
    return statistics.approx_frequent_values(applications(spark, data_dir), MEASURES, 0.5)


def income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the four measures after the exploration fill (16 ordered pairs)."""
    return statistics.correlation_matrix(exploration_filled(applications(spark, data_dir)), MEASURES)


def correlation_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six measure pairs within each property area."""
    df = applications(spark, data_dir)
    filled = df.select("property_area", *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                                          for c, v in PRESET.exploration_fill.items()])
    return statistics.correlation_matrix(filled, MEASURES, ["property_area"], ordered=False, with_n=True)


def income_percentile_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of applicant income per property area."""
    df = applications(spark, data_dir)
    pct = exact_percentiles(df, "applicant_income", [0.5, 0.9], ["property_area"], ["p50", "p90"])
    groups = df.groupBy("property_area").agg(F.count("applicant_income").alias("n"))
    return (join_null_safe(groups, pct.drop("n"), ["property_area"], "left")
            .select("property_area", F.col("n").cast("bigint").alias("n"), "p50", "p90"))


def learned_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill constants from the data: category modes and exact measure medians."""
    return statistics.fill_values(applications(spark, data_dir), TEXT_CATEGORIES, ["credit_history"], MEASURES)


def approx_fill_values(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians of the four measures with exact non-NULL counts."""
    df = applications(spark, data_dir)
    aggs = []
    for c in MEASURES:
        aggs += [F.count(c).alias(f"n__{c}"), F.percentile_approx(c, 0.5, accuracy).alias(f"m__{c}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").cast("bigint").alias("n"),
                        F.col(f"m__{c}").cast("double").alias("median_approx")) for c in MEASURES]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def profile_training_job(spark: SparkSession, data_dir: str, show: bool = False) -> DataFrame:
    """The exploration job over the raw labelled table.

    Reports the schema, the first ten rows, the values filling more than half
    of each measure (by exact counts) and the
    Pearson matrix after the exploration fill: all small, they are logged (or
    printed with ``show``).  Returns the per-column summary with missing counts.
    """
    df = applications(spark, data_dir)
    reports = {
        "schema": profile.schema_report(spark, df),
        "first rows": profile.preview(df, 10),
        "frequent values": statistics.frequent_values(df, MEASURES, 0.5),
        "correlations": statistics.correlation_matrix(exploration_filled(df), MEASURES),
    }
    for title, report in reports.items():
        if show:
            print(title)
            report.show(truncate=False)
        else:
            log.info("%s: %s", title, [tuple(r) for r in report.collect()])
    return profile.describe_columns(df, APPLICATION_COLUMNS, with_missing=True)
