"""Streaming jobs survive a stop and restart: files arriving after the first run
are processed once, state carries repeats across runs, and the final output
equals the batch job over all files."""

import pytest
from pyspark.sql import functions as F

from lendwise.operators import independence, quality
from lendwise.operators.merge import read_merged
from lendwise.plans.outcomes import current_decisions
from lendwise.sources.tables import read_table, stream_folder
from lendwise.spec import LOAN_OUTCOMES_SCHEMA, TESTED_LEVELS
from lendwise.statements import job_sql
from lendwise.streaming import jobs
from lendwise.workspace import fresh_path
from tests.support import assert_same_rows, duck


def _landing(spark, df, parts, arrival_col=None):
    """Split rows into ``parts`` arrival files: by hash (repeats may land in
    different files), or in arrival order of ``arrival_col``."""
    folder = fresh_path(spark, "test_landing")
    if arrival_col:
        from pyspark.sql import Window
        part = F.floor(F.percent_rank().over(Window.orderBy(arrival_col)) * parts * 0.9999)
    else:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    tagged = df.withColumn("_part", part)
    return folder, [tagged.where(F.col("_part") == p).drop("_part") for p in range(parts)]


def _run_in_two_stops(spark, df, parts, start, arrival_col=None):
    folder, pieces = _landing(spark, df, parts, arrival_col)
    half = len(pieces) // 2
    for i, piece in enumerate(pieces[:half]):
        piece.write.parquet(f"{folder}/p{i}")
    base = fresh_path(spark, "test_stream")
    ckpt = f"{base}/checkpoint"
    jobs.await_completion(start(stream_folder(spark, f"{folder}/p*", df.schema, 1), base, ckpt))
    for i, piece in enumerate(pieces[half:], start=half):
        piece.write.parquet(f"{folder}/p{i}")
    jobs.await_completion(start(stream_folder(spark, f"{folder}/p*", df.schema, 1), base, ckpt))
    jobs.await_completion(start(stream_folder(spark, f"{folder}/p*", df.schema, 1), base, ckpt))
    return base


@pytest.fixture(scope="module")
def apps(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_applications").limit(3000).persist()


def test_dedupe_restart(spark, apps):
    base = _run_in_two_stops(spark, apps, 4, lambda s, b, c: jobs.start_dedupe(s, f"{b}/out", c))
    assert_same_rows(spark.read.parquet(f"{base}/out").collect(),
                     apps.dropDuplicates(["loan_id", "received_at"]).collect())


def test_missing_audit_restart(spark, apps):
    base = _run_in_two_stops(spark, apps, 4, lambda s, b, c: jobs.start_missing_audit(s, f"{b}/out", c))
    n = apps.count()
    expected = [(c, n, apps.where(F.col(c).isNull()).count()) for c in apps.columns]
    assert_same_rows(spark.read.parquet(f"{base}/out").collect(), expected)


def test_ingest_restart(spark, apps):
    base = _run_in_two_stops(spark, apps, 4, lambda s, b, c: jobs.start_ingest(
        s, f"{b}/clean", f"{b}/quarantine", c))
    clean, _ = quality.validate(apps.dropDuplicates(["loan_id", "received_at"]))
    assert_same_rows(jobs.read_batches(spark, f"{base}/clean").collect(), clean.collect())


def test_independence_cells_restart(spark, apps):
    base = _run_in_two_stops(spark, apps, 3, lambda s, b, c: jobs.start_independence_cells(s, f"{b}/out", c))
    expected = independence.outcome_table(apps, TESTED_LEVELS)
    assert_same_rows(spark.read.parquet(f"{base}/out").collect(), expected.collect())


def test_intake_counts_restart(spark, apps):
    base = _run_in_two_stops(spark, apps, 3, lambda s, b, c: jobs.start_intake_counts(s, f"{b}/out", c),
                             arrival_col="received_at")
    d = apps.dropDuplicates(["loan_id", "received_at"]).where(
        (F.unix_micros("received_at") - F.unix_micros("submitted_at")) <= F.lit(48 * 3600 * 1e6))
    day = F.timestamp_seconds(F.floor(F.unix_seconds("submitted_at") / 86400) * 86400)
    expected = d.groupBy(day.alias("window_start"), "property_area").agg(
        F.count(F.lit(1)), F.count_distinct("loan_id"))
    assert_same_rows(spark.read.parquet(f"{base}/out").collect(), expected.collect())


def test_outcome_upsert_is_order_free(spark, odd_dir):
    outcomes = read_table(spark, odd_dir, "loan_outcomes")
    shuffled = outcomes.orderBy(F.rand(5))
    base = _run_in_two_stops(spark, shuffled, 4, lambda s, b, c: jobs.start_outcome_upsert(s, f"{b}/table", c))
    expected = current_decisions(outcomes).drop("n_decisions")
    got = read_merged(spark, f"{base}/table").select(*LOAN_OUTCOMES_SCHEMA.fieldNames())
    assert_same_rows(got.collect(), expected.collect())


def test_approval_rate_by_branch_restart(spark, apps, odd_dir):
    branches = read_table(spark, odd_dir, "branches")
    base = _run_in_two_stops(spark, apps, 3, lambda s, b, c: jobs.start_approval_rate_by_branch(
        s, branches, f"{b}/out", c))
    d = apps.dropDuplicates(["loan_id", "received_at"]).join(branches.select("branch_id", "channel"),
                                                             "branch_id", "left")
    expected = d.groupBy("branch_id", "channel").agg(
        F.count(F.lit(1)), F.count_if(F.col("loan_status").isin("Y", "N")), F.count_if(F.col("loan_status") == "Y"))
    got = spark.read.parquet(f"{base}/out").select("branch_id", "channel", "n_rows", "n_labelled", "n_approved")
    assert_same_rows(got.collect(), expected.collect())


def test_overdue_requests_in_any_order_and_with_stops(spark, odd_dir):
    requests = read_table(spark, odd_dir, "score_requests").select("loan_id", "received_at")
    outcomes = read_table(spark, odd_dir, "loan_outcomes").select("loan_id", "decided_at")
    never = F.lit(None).cast("timestamp")
    both = requests.withColumn("decided_at", never).unionByName(outcomes.withColumn("received_at", never)).orderBy(F.rand(3))

    def start(stream, base, ckpt):
        return jobs.start_decision_watch(stream.where("received_at IS NOT NULL").select("loan_id", "received_at"),
                                         stream.where("decided_at IS NOT NULL").select("loan_id", "decided_at"), f"{base}/log", ckpt)

    base = _run_in_two_stops(spark, both, 4, start)
    expected = duck(odd_dir).execute(job_sql("streaming_overdue_requests")).fetchall()
    assert len(expected) > 10
    assert_same_rows(jobs.overdue_requests(spark, f"{base}/log").collect(), expected)


def test_a_timely_decision_that_arrives_late_withdraws_its_loan(spark):
    base = fresh_path(spark, "test_watch")

    def arrive(name, *rows):
        column = "received_at" if name == "requests" else "decided_at"
        df = spark.createDataFrame(rows, "loan_id string, at string").select("loan_id", F.to_timestamp("at").alias(column))
        df.write.mode("append").parquet(f"{base}/{name}")

    def listed():
        streams = [stream_folder(spark, f"{base}/{name}", spark.read.parquet(f"{base}/{name}").schema) for name in ("requests", "outcomes")]
        jobs.await_completion(jobs.start_decision_watch(*streams, f"{base}/log", f"{base}/checkpoint"))
        return [r["loan_id"] for r in jobs.overdue_requests(spark, f"{base}/log").orderBy("loan_id").collect()]

    arrive("requests", ("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-03-01"))
    arrive("outcomes", ("other", "2024-01-30"))
    assert listed() == []
    arrive("outcomes", ("other", "2024-02-15"))
    assert listed() == ["a", "b"]
    arrive("outcomes", ("a", "2024-01-20"), ("b", "2024-02-20"))
    assert listed() == ["b"]
