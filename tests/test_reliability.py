"""Streams, merges and saved models keep every row and never go stale.  All rows here are made up."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.operators import cleaning, merge, statistics
from lendwise.operators.ranking import roc_auc
from lendwise.plans import hypothesis, modelling, quality, scoring
from lendwise.sources.tables import read_table
from lendwise.streaming import runs
from tests.support import assert_same_rows


def _folder_tables(spark, small_dir, tmp_path, order="received_at"):
    """The tables again, each as a folder of part files."""
    for name in ("loan_applications", "score_requests", "loan_outcomes", "branches"):
        df = read_table(spark, small_dir, name)
        if name == "loan_applications":
            df = df.repartitionByRange(4, F.desc(order))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", ["streaming_missing_audit", "streaming_intake_counts", "streaming_dedupe_requests",
                                 "streaming_outcome_upsert", "streaming_approval_rate_by_branch"])
def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path, job):
    run = getattr(runs, job)
    assert_same_rows(run(spark, _folder_tables(spark, small_dir, tmp_path)).collect(), run(spark, small_dir).collect())


def test_a_merge_that_stops_half_way_loses_nothing(spark):
    path = workspace.fresh_path(spark, "test_merge_stop")
    day = lambda d: dt.datetime(2024, 1, d)
    schema = "loan_id string, received_at timestamp, score double"
    merge.merge_latest(spark, path, spark.createDataFrame([("a", day(1), 0.1), ("b", day(1), 0.2)], schema), "loan_id", "received_at")
    half = spark.createDataFrame([("x", day(9), 9.0)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{path}/v2")  # as a merge leaves it that stops before its end
    assert {r["loan_id"] for r in merge.read_merged(spark, path).collect()} == {"a", "b"}
    merge.merge_latest(spark, path, spark.createDataFrame([("b", day(2), 0.3), ("c", day(1), 0.4)], schema), "loan_id", "received_at")
    assert {(r["loan_id"], r["score"]) for r in merge.read_merged(spark, path).collect()} == {("a", 0.1), ("b", 0.3), ("c", 0.4)}


def test_many_merges_seldom_write_the_same_rows_again(spark):
    path, written = workspace.fresh_path(spark, "test_merge_many"), 0
    for n in range(1, 14):
        batch = spark.range(10 * n, 10 * n + 15).select("id", F.lit(n).alias("version"))  # 5 ids return in the next batch
        merge.merge_latest(spark, path, batch, "id", "version")
        written += spark.read.parquet(f"{path}/v{n}").count()
    assert written <= 13 * 15 * 3  # 1,235 if every merge wrote the whole table
    found = sorted(tuple(r) for r in merge.read_merged(spark, path).collect())
    assert found == [(i, min(i // 10, 13)) for i in range(10, 145)]


def test_a_version_that_cannot_be_read_stops_the_merge(spark):
    path = workspace.fresh_path(spark, "test_merge_broken")
    batch = spark.createDataFrame([("a", 1)], "loan_id string, received_at int")
    merge.merge_latest(spark, path, batch, "loan_id", "received_at")
    folder = f"{path}/v1".removeprefix("file:")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"not parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        merge.merge_latest(spark, path, batch, "loan_id", "received_at")
    assert merge._numbers(spark, path)[0] == 1


def test_saved_models_follow_the_training_data_only(spark, small_dir, tmp_path):
    base = modelling.data_version(spark, small_dir)
    apps, requests = read_table(spark, small_dir, "loan_applications"), read_table(spark, small_dir, "score_requests")
    apps.orderBy(F.rand(3)).write.parquet(str(tmp_path / "a/loan_applications.parquet"))
    requests.limit(5).write.parquet(str(tmp_path / "a/score_requests.parquet"))
    assert modelling.data_version(spark, str(tmp_path / "a")) == base
    flipped = F.when(F.col("loan_status") == "Y", "N").otherwise("Y")
    apps.withColumn("loan_status", flipped).write.parquet(str(tmp_path / "b/loan_applications.parquet"))
    assert modelling.data_version(spark, str(tmp_path / "b")) != base


def test_scores_survive_saving_a_model_fitted_here(spark, small_dir):
    rows = scoring.model_roundtrip_scores(spark, small_dir).collect()
    assert rows and all(r["probability_before"] == r["probability_after"] for r in rows)


def test_an_existing_export_is_noticed_before_training(spark, small_dir, tmp_path):
    with pytest.raises(FileExistsError):
        modelling.run_modelling_job(spark, small_dir, str(tmp_path / "run"), str(tmp_path))
    assert not (tmp_path / "run").exists()


def test_correlation_uses_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, 1.0), (None, 9.0), (10.0, 2.0)], "x double, y double")
    found = {(r["col_a"], r["col_b"]): r["r"] for r in statistics.correlation_matrix(df, ["x", "y"]).collect()}
    assert found["x", "y"] == pytest.approx(df.agg(F.corr("x", "y")).first()[0]) and found["x", "x"] == 1.0


def test_fill_missing_treats_nan_as_null(spark):
    df = spark.createDataFrame([(float("nan"), None, None), (0.0, "", 3)], "x double, y string, z int")
    assert [tuple(r) for r in cleaning.fill_missing(df, {"x": 7, "y": "u"}).collect()] == [(7.0, "u", None), (0.0, "", 3)]


def test_clean_raises_incomes_to_their_power(spark, small_dir):
    row = read_table(spark, small_dir, "loan_applications").limit(1).withColumn("applicant_income", F.lit(1000))
    assert any(isinstance(v, float) and math.isclose(v, 9.997697679981565) for v in cleaning.clean(row).first())


def test_empty_inputs_count_zero(spark, small_dir, tmp_path):
    for name in ("loan_applications", "score_requests", "loan_outcomes"):
        read_table(spark, small_dir, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r["n_rows"] for r in quality.exact_duplicate_rows(spark, str(tmp_path)).collect()} == {0}
    empty = spark.createDataFrame([], "s double, y string")
    assert tuple(roc_auc(empty, "s", F.col("y") == "Y").first()) == (0, 0, None)
    assert {r["n_pos"] for r in hypothesis.income_auc(spark, str(tmp_path)).collect()} == {0}
