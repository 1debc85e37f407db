"""Cleaning, validation, deduplication and arrival audits of the incoming tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.functions.columns import hours_between, utc_month
from lendwise.operators import cleaning, quality, versions
from lendwise.sources.tables import read_table
from lendwise.spec import CANONICAL_LEVELS, LABEL, TEXT_CATEGORIES

log = logging.getLogger(__name__)


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the preset fill and power-transformed measures."""
    return cleaning.clean(read_table(spark, data_dir, "loan_applications"))


def clean_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications awaiting a decision, cleaned exactly like the labelled rows."""
    return cleaning.clean(read_table(spark, data_dir, "score_requests"), label=None)


def category_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw category spelling with its canonical level and row count."""
    tables = {"loan_applications": read_table(spark, data_dir, "loan_applications"),
              "score_requests": read_table(spark, data_dir, "score_requests")}
    columns = {"loan_applications": [*TEXT_CATEGORIES, LABEL], "score_requests": TEXT_CATEGORIES}
    return quality.level_audit(tables, columns, CANONICAL_LEVELS)


RULE_COLUMNS = ["loan_id", "received_at", *TEXT_CATEGORIES, LABEL, "applicant_income", "coapplicant_income",
                "loan_amount", "loan_amount_term", "credit_history"]


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled rows breaking each validation rule.

    loan_id and received_at fix the whole row, so they identify exact repeats;
    only the columns the rules read are hashed and shuffled to drop them.
    """
    rows = read_table(spark, data_dir, "loan_applications").select(*RULE_COLUMNS)
    return quality.reason_counts(rows.distinct())


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and multi-version loans per incoming table."""
    def audit(name: str) -> DataFrame:
        rows = read_table(spark, data_dir, name)
        # A hash of all columns stands for the row, which may hold long remarks.  NULL hashes like no
        # value at all, so which columns are NULL is hashed too.
        missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in rows.columns))
        return versions.duplicate_audit(rows.select("loan_id", F.xxhash64(*rows.columns, missing).alias("row")), "loan_id", name)

    return audit("loan_applications").unionByName(audit("score_requests")).unionByName(audit("loan_outcomes"))


def counted_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its ``_copies``, so that counting the rows read
    needs no second scan.

    Rows are dealt to tasks before they are combined: few are repeats, and a task would otherwise
    hold nearly all rows of its part of the files in memory.
    """
    return raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def ingest(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> dict:
    """Validate and normalise raw labelled rows, writing a clean and a quarantine table.

    Exact repeats are dropped first; resubmissions (same loan, other
    ``received_at``) all stay.  Both tables are replaced, so a rerun on the same
    input leaves them unchanged.  Returns the counts read, kept and rejected.
    """
    distinct = counted_rows(raw)
    tagged = distinct.withColumn("reject_reason", quality.reject_reasons(distinct))
    tagged = tagged.persist()
    try:
        kept = (tagged.where(F.col("reject_reason") == "")
                .withColumns(quality.normalised_columns(raw)).select(*raw.columns))
        rejected = tagged.where(F.col("reject_reason") != "").drop("_copies")
        kept.write.mode("overwrite").parquet(clean_path)
        rejected.write.mode("overwrite").parquet(quarantine_path)
        rows_read = tagged.agg(F.sum("_copies")).first()[0] or 0
    finally:
        tagged.unpersist()
    report = {
        "rows_read": int(rows_read),
        "rows_kept": spark.read.parquet(clean_path).count(),
        "rows_rejected": spark.read.parquet(quarantine_path).count(),
    }
    log.info("ingest %s", report)
    return report


def ingest_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: explicit-schema read, validation, quarantine, clean table.

    Writes ``clean`` and ``quarantine`` under ``out_dir`` (by default a folder
    fixed by the input path in the session's work folder) and returns the
    clean table as written.
    """
    out_dir = out_dir or workspace.stable_path(spark, "ingest_applications", data_dir)
    raw = read_table(spark, data_dir, "loan_applications")
    ingest(spark, raw, f"{out_dir}/clean", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def dedupe_latest_applications(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The latest received version of each labelled loan, written as a table keyed by loan_id."""
    out_path = out_path or workspace.stable_path(spark, "dedupe_latest_applications", data_dir)
    df = read_table(spark, data_dir, "loan_applications")
    latest = versions.latest_by_key(df, "loan_id", "received_at")
    latest.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(df.schema).parquet(out_path)


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans received in more than one version, with what changed."""
    df = read_table(spark, data_dir, "loan_applications")
    out = versions.version_changes(df, "loan_id", "received_at", [LABEL, "loan_amount"])
    return out.select("loan_id", F.col("n_versions").cast("bigint").alias("n_versions"),
                      "first_received_at", "last_received_at",
                      F.col(f"{LABEL}_changed").alias("status_changed"),
                      F.col("loan_amount_changed").alias("amount_changed"))


def late_arrivals(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Rows stored more than a day after submission, per table and month of submission."""
    parts = []
    for name in ("loan_applications", "score_requests"):
        df = read_table(spark, data_dir, name)
        parts.append(df.select(F.lit(name).alias("table_name"),
                               utc_month(F.col("submitted_at"), spark).alias("month"),
                               hours_between(F.col("received_at"), F.col("submitted_at")).alias("_delay")))
    union = parts[0].unionByName(parts[1])
    return (union.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > F.lit(late_hours)).alias("n_late"),
        F.max("_delay").alias("max_delay_hours"))
        .select("table_name", "month", F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_late").cast("bigint").alias("n_late"),
                (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_hours"))


def resubmission_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What resubmission changes: outcomes of the first and final version of resubmitted loans.

    Versions are distinct ``(loan_id, received_at)`` rows; a loan counts when it
    has at least two.  One row: loans, approval rate of first and of final
    versions among those labelled Y or N, and loans whose outcome went from N
    to Y and from Y to N.
    """
    rows = read_table(spark, data_dir, "loan_applications").select("loan_id", "received_at", LABEL).distinct()
    per_loan = rows.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min_by(LABEL, "received_at").alias("_first"),
        F.max_by(LABEL, "received_at").alias("_final")).where(F.col("_versions") >= 2)
    first_ok = F.col("_first").isin("Y", "N")
    final_ok = F.col("_final").isin("Y", "N")
    return per_loan.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        (F.count_if(F.col("_first") == "Y") / F.count_if(first_ok)).alias("first_approval_rate"),
        (F.count_if(F.col("_final") == "Y") / F.count_if(final_ok)).alias("final_approval_rate"),
        F.count_if((F.col("_first") == "N") & (F.col("_final") == "Y")).cast("bigint").alias("n_now_approved"),
        F.count_if((F.col("_first") == "Y") & (F.col("_final") == "N")).cast("bigint").alias("n_now_rejected"))
