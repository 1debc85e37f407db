"""Streaming jobs run over the tables of a data folder until every file that has
arrived is processed (``availableNow``), returning their final output.

Each run gets fresh output and checkpoint folders in the session's work
folder; pass explicit paths to resume a long-running job instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendwise import workspace
from lendwise.operators import independence
from lendwise.operators.merge import read_merged
from lendwise.plans.scoring import saved_model_path
from lendwise.sources.tables import read_table, stream_table
from lendwise.spec import TESTED_LEVELS
from lendwise.streaming import jobs


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = workspace.fresh_path(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running NULL counts per column over the arriving labelled rows."""
    out, ckpt = _paths(spark, "streaming_missing_audit")
    jobs.await_completion(jobs.start_missing_audit(stream_table(spark, data_dir, "loan_applications"), out, ckpt))
    return spark.read.parquet(out)


def streaming_approval_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running approval rate per branch over distinct arriving labelled rows."""
    out, ckpt = _paths(spark, "streaming_approval_rate_by_branch")
    query = jobs.start_approval_rate_by_branch(stream_table(spark, data_dir, "loan_applications"),
                                               read_table(spark, data_dir, "branches"), out, ckpt)
    jobs.await_completion(query)
    return spark.read.parquet(out)


def streaming_independence_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven independence tests from counts kept current by a stream."""
    out, ckpt = _paths(spark, "streaming_independence_tests")
    jobs.await_completion(jobs.start_independence_cells(stream_table(spark, data_dir, "loan_applications"), out, ckpt))
    return independence.chi_square_tests(spark.read.parquet(out), features=list(TESTED_LEVELS))


def streaming_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending applications with exact repeats dropped as they arrive."""
    out, ckpt = _paths(spark, "streaming_dedupe_requests")
    jobs.await_completion(jobs.start_dedupe(stream_table(spark, data_dir, "score_requests"), out, ckpt))
    return spark.read.parquet(out)


def streaming_ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous validation of arriving labelled rows, with quarantine; returns the clean rows."""
    base = workspace.fresh_path(spark, "streaming_ingest_applications")
    query = jobs.start_ingest(stream_table(spark, data_dir, "loan_applications"), f"{base}/clean",
                              f"{base}/quarantine", f"{base}/checkpoint")
    jobs.await_completion(query)
    return jobs.read_batches(spark, f"{base}/clean")


def streaming_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per property area of rows that arrived within 48 hours."""
    out, ckpt = _paths(spark, "streaming_intake_counts")
    jobs.await_completion(jobs.start_intake_counts(stream_table(spark, data_dir, "loan_applications"), out, ckpt))
    return spark.read.parquet(out)


def streaming_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-decision table maintained from the decision feed."""
    out, ckpt = _paths(spark, "streaming_outcome_upsert")
    jobs.await_completion(jobs.start_outcome_upsert(stream_table(spark, data_dir, "loan_outcomes"), out, ckpt))
    return read_merged(spark, out)


def streaming_score_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score arriving pending applications with the saved model."""
    fitted = PipelineModel.load(model_path or saved_model_path(spark, data_dir))
    out, ckpt = _paths(spark, "streaming_score_job")
    jobs.await_completion(jobs.start_scoring(stream_table(spark, data_dir, "score_requests"), fitted, out, ckpt))
    return spark.read.parquet(out)


def streaming_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that got no decision within 30 days, from both feeds as they arrive."""
    log, ckpt = _paths(spark, "streaming_overdue_requests")
    jobs.await_completion(jobs.start_decision_watch(stream_table(spark, data_dir, "score_requests"),
                                                    stream_table(spark, data_dir, "loan_outcomes"), log, ckpt))
    return jobs.overdue_requests(spark, log)
