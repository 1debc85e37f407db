"""The loan model: raw rows score without cleaning outside the model, a saved
and reloaded model scores identically, tuning grades every grid point, fold
stages never see held-out labels, and the elastic-net fit is optimal."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from lendwise.operators import encoding, model, versions
from lendwise.plans import modelling, scoring
from lendwise.sources.tables import read_table
from lendwise.spec import ENCODED_FEATURES, OUTCOMES, SCORE_REQUESTS_SCHEMA, Preset
from lendwise.workspace import fresh_path

SMALL = Preset(reg_params=(0.01,), elastic_net_params=(0.1, 0.5), num_folds=2)


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return read_table(spark, small_dir, "loan_applications").where(F.col("loan_status").isin(*OUTCOMES)).persist()


@pytest.fixture(scope="module")
def fitted(labelled):
    labels = encoding.label_order(labelled)
    return model.fit_pipeline(labelled, labels, 0.01, 0.3), labels


def _odd_requests(spark):
    # Made-up pending applications with unseen spellings, NULLs and a negative income.
    t = dt.datetime(2025, 3, 1, 12)
    rows = [("LPX1", "robot", None, "7", None, "MAYBE", -500, None, None, None, None, "Moon", None, t, t),
            ("LPX2", None, None, None, None, None, None, None, None, None, None, None, None, t, t),
            ("LPX3", "Male", "Yes", "0", "Graduate", "No", 5000, 0, 120, 350, 1, "Urban", 1, t, t)]
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)


def test_scores_raw_odd_rows_and_reloads_identically(spark, fitted):
    pipeline, labels = fitted
    rows = _odd_requests(spark)
    before = {r["loan_id"]: r for r in model.score(pipeline, rows, ["loan_id"]).collect()}
    path = fresh_path(spark, "test_model")
    pipeline.write().save(path)
    after = {r["loan_id"]: r for r in model.score(PipelineModel.load(path), rows, ["loan_id"]).collect()}
    assert set(before) == {"LPX1", "LPX2", "LPX3"}
    for k in before:
        assert 0.0 <= before[k]["probability_y"] <= 1.0
        assert before[k]["probability_y"] == after[k]["probability_y"]
        assert before[k]["loan_status"] == ("Y" if before[k]["probability_y"] > 0.5 else "N")


def test_decoder_inverts_label_encoding(fitted, labelled):
    pipeline, labels = fitted
    out = pipeline.transform(labelled).select("label", "loan_status", "prediction", "predicted_status").collect()
    assert all(labels[int(r["label"])] == r["loan_status"] for r in out)
    assert all(labels[int(r["prediction"])] == r["predicted_status"] for r in out)
    assert labels[1] == "N"


def test_tuning_grades_every_point(spark, labelled):
    labels = encoding.label_order(labelled)
    tagged = modelling.with_split(labelled, SMALL).where(F.col("split") == "train")
    result = model.tune(tagged, "fold", labels, SMALL, parallelism=2)
    assert [(m[0], m[1]) for m in result.metrics] == [(0.01, 0.1), (0.01, 0.5)]
    assert sum(m[3] for m in result.metrics) == 1
    assert all(0.0 <= m[2] <= 1.0 for m in result.metrics)
    best = max(result.metrics, key=lambda m: m[2])
    assert result.best == (best[0], best[1])


def test_tuning_fits_feature_stages_without_the_held_out_fold(labelled, monkeypatch):
    fitted_on = []

    class Recorder(Pipeline):
        def fit(self, rows):
            fitted_on.append(sorted(r["fold"] for r in rows.select("fold").distinct().collect()))
            return super().fit(rows)

    monkeypatch.setattr(model, "Pipeline", Recorder)
    train = modelling.with_split(labelled, SMALL).where(F.col("split") == "train")
    model.tune(train, "fold", encoding.label_order(labelled), SMALL, parallelism=2)
    assert sorted(fitted_on) == [[0], [1]]


def test_elastic_net_fit_meets_optimality_conditions(spark, small_dir):
    reg, alpha = 0.01, 0.5
    fit = modelling.logistic_coefficients(spark, small_dir, reg, alpha)
    coefs = {r["feature"]: r["coefficient"] for r in fit.collect()}
    rows = modelling.encoded_rows(spark, small_dir).select("label", *ENCODED_FEATURES).toPandas()
    x = rows[ENCODED_FEATURES].to_numpy(dtype=float)
    y = rows["label"].to_numpy(dtype=float)
    w = np.array([coefs[f] for f in ENCODED_FEATURES])
    p = 1.0 / (1.0 + np.exp(-(x @ w + coefs["intercept"])))
    std = x.std(axis=0, ddof=1)
    assert abs(np.mean(p - y)) < 1e-5
    for j in range(len(w)):
        if std[j] == 0:
            assert w[j] == 0.0
            continue
        ws = w[j] * std[j]
        grad = np.mean((p - y) * x[:, j]) / std[j] + reg * (1 - alpha) * ws
        if abs(ws) > 1e-8:
            assert grad + reg * alpha * np.sign(ws) == pytest.approx(0.0, abs=1e-4)
        else:
            assert abs(grad) <= reg * alpha + 1e-4


def test_coefficients_by_input_names_selected_candidates(fitted):
    pipeline, _ = fitted
    values = model.coefficients_by_input(pipeline)
    names = [n for n, _ in values]
    assert names[0] == "intercept" and names[-2:] == model.INCOME_INPUTS
    assert len(names) == 1 + 7 + 2 and set(names[1:-2]) <= set(model.CANDIDATE_NAMES)
    order = [model.CANDIDATE_NAMES.index(n) for n in names[1:-2]]
    assert order == sorted(order)


def test_calibration_bins_cover_every_decided_loan(spark, small_dir):
    bins = scoring.calibration_by_decile(spark, small_dir).collect()
    joined = scoring._predictions_with_outcomes(spark, small_dir).where(F.col("actual").isin(*OUTCOMES)).count()
    assert sum(r["n"] for r in bins) == joined
    assert all(1 <= r["bin"] <= 10 and 0.0 <= r["approval_rate"] <= 1.0 for r in bins)


def test_streaming_scores_equal_batch_scores(spark, fitted, small_dir):
    from lendwise.sources.tables import stream_folder
    from lendwise.streaming import jobs
    pipeline, _ = fitted
    requests = read_table(spark, small_dir, "score_requests")
    landing = fresh_path(spark, "test_score_landing")
    requests.write.parquet(f"{landing}/a")
    requests.limit(50).write.parquet(f"{landing}/b")
    out = fresh_path(spark, "test_score_out")
    query = jobs.start_scoring(stream_folder(spark, f"{landing}/*", SCORE_REQUESTS_SCHEMA, 1), pipeline,
                               f"{out}/table", f"{out}/checkpoint")
    jobs.await_completion(query)
    streamed = {(r["loan_id"], r["received_at"]): (r["loan_status"], r["probability_y"])
                for r in spark.read.parquet(f"{out}/table").collect()}
    batch = model.score(pipeline, requests.distinct(), ["loan_id", "received_at"]).collect()
    assert spark.read.parquet(f"{out}/table").count() == len(batch)
    assert all(streamed[(r["loan_id"], r["received_at"])] == (r["loan_status"], r["probability_y"]) for r in batch)


def test_contributions_to_refusals_add_up_to_the_log_odds(spark, fitted, labelled, small_dir):
    pipeline, _ = fitted
    requests = versions.latest_by_key(read_table(spark, small_dir, "score_requests"), "loan_id", "received_at")
    refused = {r["loan_id"]: r["probability_y"] for r in model.score(pipeline, requests, ["loan_id"]).where("loan_status = 'N'").collect()}
    reasons = defaultdict(list)
    for row in scoring.explain_refusals(pipeline, requests, labelled).collect():
        reasons[row["loan_id"]].append(row)
    assert refused and set(reasons) == set(refused)
    for loan, rows in reasons.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 10))
        assert rows == sorted(rows, key=lambda r: (-r["contribution"], r["input"]))
        odds = rows[0]["baseline"] + sum(r["contribution"] for r in rows)
        assert odds == pytest.approx(math.log((1 - refused[loan]) / refused[loan]), abs=1e-9)
