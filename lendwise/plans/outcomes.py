"""The late-arriving decision feed: current decisions, corrections, orphans, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.functions.columns import hours_between
from lendwise.operators import versions
from lendwise.operators.ranking import percentiles_from_counts
from lendwise.sources.csv_io import read_csv, write_csv
from lendwise.sources.tables import read_table
from lendwise.workspace import materialize


def current_decisions(outcomes: DataFrame) -> DataFrame:
    """The latest decision per loan, with the number of distinct decisions it had.

    ``loan_id`` and ``decided_at`` fix a row, so distinct decisions are distinct
    ``decided_at`` values.
    """
    return versions.latest_by_key(outcomes, "loan_id", "decided_at",
                                  extra={"n_decisions": F.count_distinct("decided_at")})


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision per loan; later decisions correct earlier ones."""
    out = current_decisions(read_table(spark, data_dir, "loan_outcomes"))
    return out.withColumn("n_decisions", F.col("n_decisions").cast("bigint"))


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions for loans never sent for scoring."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    per_loan = outcomes.groupBy("loan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("decided_at").alias("first_decided_at"))
    requested = read_table(spark, data_dir, "score_requests").select("loan_id")
    return per_loan.join(requested, "loan_id", "left_anti")


def outcome_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose decision changed, with first and final outcome and the number of changes."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return versions.status_changes(outcomes, "loan_id", "decided_at", "loan_status")


def decision_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first submission to current decision, per decision source.

    Lags collapse to distinct values with counts once; count, mean, maximum
    and the exact median all come from that table.
    """
    current = current_decisions(read_table(spark, data_dir, "loan_outcomes"))
    first_submitted = (read_table(spark, data_dir, "score_requests")
                       .groupBy("loan_id").agg(F.min("submitted_at").alias("submitted_at")))
    lags = current.join(first_submitted, "loan_id").select(
        "decision_source", hours_between(F.col("decided_at"), F.col("submitted_at")).alias("lag_hours"))
    counts = materialize(lags.groupBy("decision_source", "lag_hours").agg(F.count(F.lit(1)).alias("_c")))
    stats = counts.groupBy("decision_source").agg(
        F.sum("_c").cast("bigint").alias("n"),
        (F.sum(F.col("lag_hours") * F.col("_c")) / F.sum("_c")).alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"))
    median = percentiles_from_counts(counts, "lag_hours", "_c", [0.5], ["decision_source"], ["median_lag_hours"])
    return (stats.join(median.drop("n"), "decision_source", "left")
            .select("decision_source", "n", "mean_lag_hours", "median_lag_hours", "max_lag_hours"))


def export_decisions_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current decision per loan as headed CSV (Loan_ID, Loan_Status) and read it back.

    The target folder must not exist yet; by default a fresh one in the
    session's work folder is used.
    """
    out_path = out_path or workspace.fresh_path(spark, "export_decisions_csv")
    current = current_decisions(read_table(spark, data_dir, "loan_outcomes"))
    write_csv(current.select(F.col("loan_id").alias("Loan_ID"), F.col("loan_status").alias("Loan_Status")),
              out_path)
    return read_csv(spark, out_path, "Loan_ID string, Loan_Status string")


def labelled_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each decided loan's last request that had arrived by its current decision, with its outcome."""
    decisions = current_decisions(outcomes).select("loan_id", "loan_status", "decided_at")
    in_time = requests.join(decisions, "loan_id").where(F.col("received_at") <= F.col("decided_at"))
    return versions.latest_by_key(in_time, "loan_id", "received_at").drop("decided_at")


def extend_training_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn decided requests into labelled applications and add them to the training history.

    Each loan takes the outcome of its current decision and the last version that had arrived by
    then, so nothing learned after the decision gets into training.  Writes under ``out_dir``,
    replacing an earlier run: ``added`` (returned), ``history`` (all labelled applications with
    the added ones) and ``set_aside`` (loans whose every request arrived after the decision).
    """
    out_dir = out_dir or workspace.stable_path(spark, "extend_training_history", data_dir)
    applications = read_table(spark, data_dir, "loan_applications")
    requests, outcomes = read_table(spark, data_dir, "score_requests"), read_table(spark, data_dir, "loan_outcomes")
    added = labelled_requests(requests, outcomes).withColumn("remarks", F.lit(None).cast("string"))
    added.select(*applications.columns).write.mode("overwrite").parquet(f"{out_dir}/added")
    arrived = requests.groupBy("loan_id").agg(F.min("received_at").alias("first_received_at"))
    late = arrived.join(current_decisions(outcomes).select("loan_id", "decided_at"), "loan_id")
    late.where("first_received_at > decided_at").write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    added = spark.read.schema(applications.schema).parquet(f"{out_dir}/added")
    applications.unionByName(added).write.mode("overwrite").parquet(f"{out_dir}/history")
    return added
