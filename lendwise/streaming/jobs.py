"""Streaming jobs: each ``start_*`` function wires a streaming DataFrame to its
sink and returns the running query; callers choose the trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.functions.columns import bounded_broadcast, hours_between
from lendwise.operators import independence, model, quality
from lendwise.operators.merge import merge_latest
from lendwise.spec import TESTED_LEVELS

KEY = ["loan_id", "received_at"]


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(**(trigger or {"availableNow": True}))


def _overwrite_whole(out_path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(out_path)
    return write


def start_missing_audit(stream: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running NULL counts of every column (every row counted, repeats included)."""
    cols = stream.columns
    totals = stream.agg(F.count(F.lit(1)).alias("n_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in cols])

    def shape(batch: DataFrame) -> DataFrame:
        structs = [F.struct(F.lit(c).alias("column_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
                            F.col(f"m__{c}").cast("bigint").alias("n_missing")) for c in cols]
        return batch.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")

    return (_writer(totals, checkpoint, trigger, "complete")
            .foreachBatch(_overwrite_whole(out_path, shape)).start())


def start_approval_rate_by_branch(stream: DataFrame, branches: DataFrame, out_path: str, checkpoint: str,
                                  trigger: dict | None = None, max_branches: int = 100_000) -> StreamingQuery:
    """Running approval rate per branch over distinct rows (exact repeats dropped in state)."""
    distinct = stream.dropDuplicates(KEY)
    small = bounded_broadcast(branches.select("branch_id", "channel"), max_branches)
    joined = distinct.join(small, "branch_id", "left")
    counts = joined.groupBy("branch_id", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("loan_status").isin("Y", "N")).alias("n_labelled"),
        F.count_if(F.col("loan_status") == "Y").alias("n_approved"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("branch_id", "channel", F.col("n_rows").cast("bigint").alias("n_rows"),
                            F.col("n_labelled").cast("bigint").alias("n_labelled"),
                            F.col("n_approved").cast("bigint").alias("n_approved"),
                            F.when(F.col("n_labelled") > 0, F.col("n_approved") / F.col("n_labelled"))
                            .alias("approval_rate"))

    return (_writer(counts, checkpoint, trigger, "complete")
            .foreachBatch(_overwrite_whole(out_path, shape)).start())


def start_independence_cells(stream: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running outcome-by-level counts of the seven tested attributes (every row counted)."""
    table = independence.outcome_table(stream, TESTED_LEVELS)
    return (_writer(table, checkpoint, trigger, "complete")
            .foreachBatch(_overwrite_whole(out_path)).start())


def start_dedupe(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop rows whose key has already arrived; append the rest to a Parquet table."""
    return (_writer(stream.dropDuplicates(KEY), checkpoint, trigger, "append")
            .format("parquet").option("path", out_path).start())


def start_ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Validate and normalise arriving rows; exact repeats pass once.

    Each micro-batch writes its kept and rejected rows into ``batch_id=<n>``
    folders of the two tables, replacing what a failed attempt of the same
    batch may have left, so restarts never duplicate output.
    """
    columns = stream.columns
    distinct = stream.dropDuplicates(KEY)
    tagged = distinct.withColumn("reject_reason", quality.reject_reasons(distinct))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept = (batch.where(F.col("reject_reason") == "").drop("reject_reason")
                    .withColumns(quality.normalised_columns(batch.select(*columns))).select(*columns))
            kept.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
            batch.where(F.col("reject_reason") != "").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return _writer(tagged, checkpoint, trigger, "append").foreachBatch(write).start()


def start_intake_counts(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                        max_delay_hours: float = 48.0, allowed_disorder_hours: int | None = None) -> StreamingQuery:
    """Daily counts per property area of rows received within ``max_delay_hours``.

    Rows and loans are counted once per UTC day and area through
    deduplication state, in whatever order they arrive.  ``allowed_disorder_hours``
    bounds that state: rows that arrive so much behind the newest ones (beyond the
    lateness limit and a day) are then left out.
    """
    on_time = stream.where(hours_between(F.col("received_at"), F.col("submitted_at")) <= F.lit(max_delay_hours))
    day_start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("submitted_at")) / F.lit(86400)) * F.lit(86400))
    dayed = on_time.withColumn("window_start", day_start)
    if allowed_disorder_hours is not None:
        dayed = dayed.withWatermark("window_start", f"{int(max_delay_hours) + 24 + allowed_disorder_hours} hours")
    # Each row yields a row key (its version) and a loan key ("*"), deduplicated per day and area.
    keyed = dayed.select("window_start", "property_area", "loan_id",
                         F.explode(F.array(F.col("received_at").cast("string"), F.lit("*"))).alias("_version"))
    distinct = keyed.dropDuplicates(["window_start", "property_area", "loan_id", "_version"])
    counts = distinct.groupBy("window_start", "property_area").agg(
        F.count_if(F.col("_version") != "*").alias("n_rows"), F.count_if(F.col("_version") == "*").alias("n_loans"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("window_start", "property_area", F.col("n_rows").cast("bigint").alias("n_rows"),
                            F.col("n_loans").cast("bigint").alias("n_loans"))

    return (_writer(counts, checkpoint, trigger, "complete")
            .foreachBatch(_overwrite_whole(out_path, shape)).start())


def start_outcome_upsert(stream: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of decisions into a table keyed by loan_id; a later decided_at wins."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table_path, batch, "loan_id", "decided_at")

    return _writer(stream, checkpoint, trigger, "append").foreachBatch(write).start()


def start_scoring(stream: DataFrame, fitted: PipelineModel, out_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score each distinct arriving row with a saved model and append the predictions."""
    scored = model.score(fitted, stream.dropDuplicates(KEY), KEY)
    return _writer(scored, checkpoint, trigger, "append").format("parquet").option("path", out_path).start()


def start_decision_watch(requests: DataFrame, outcomes: DataFrame, log_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Follow requests and decisions as one stream and log the earliest of each for every loan.

    A micro-batch writes one row for each loan in it to its own ``batch_id=<n>`` folder, which a
    repeated attempt replaces.  Earliest instants only ever move back, so the log gives the same
    answer in whatever order rows arrive, and no state has to be kept for open loans.
    """
    never = F.lit(None).cast("timestamp")
    changes = requests.select("loan_id", "received_at", never.alias("decided_at")).unionByName(
        outcomes.select("loan_id", never.alias("received_at"), "decided_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("loan_id").agg(F.min("received_at").alias("first_received_at"), F.min("decided_at").alias("first_decided_at"),
                                      F.max("decided_at").alias("last_decided_at"))
         .write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}"))

    return _writer(changes, checkpoint, trigger, "append").foreachBatch(write).start()


def overdue_requests(spark: SparkSession, log_path: str, days: int = 30) -> DataFrame:
    """Loans without a decision within ``days`` of their first request, as far as the log of
    ``start_decision_watch`` goes.

    A loan is listed once a decision on any loan is as late as its deadline, and is gone from the
    list when a decision that was in time arrives after all.  ``decided_at`` is a decision that came
    too late.
    """
    seen = read_batches(spark, log_path)
    now = seen.agg(F.unix_micros(F.max("last_decided_at"))).first()[0]
    loans = seen.groupBy("loan_id").agg(F.min("first_received_at").alias("first_received_at"), F.min("first_decided_at").alias("decided_at"))
    deadline = F.col("first_received_at") + F.expr(f"INTERVAL '{24 * days}' HOUR")
    return loans.withColumn("deadline", deadline).where(
        (F.unix_micros("deadline") <= F.lit(now)) & (F.col("decided_at").isNull() | (F.col("decided_at") > F.col("deadline")))).select(
        "loan_id", "first_received_at", "deadline", "decided_at")


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query (typically ``availableNow``) to stop, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written in ``batch_id=<n>`` folders, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
