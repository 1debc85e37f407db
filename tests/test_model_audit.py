"""Models from a table description, and fill values learned as a part of the model."""

import math
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from lendwise.operators import described_model, logistic_grid, model
from lendwise.operators.statistics import fill_values
from lendwise.operators.versions import latest_by_key
from lendwise.plans import model_audit
from lendwise.sources.tables import read_table
from lendwise.spec import MEASURES, TEXT_CATEGORIES
from lendwise.workspace import fresh_path


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return model_audit.reviewed_requests(*(read_table(spark, small_dir, t) for t in ("score_requests", "loan_outcomes", "branches"))).persist()


def test_review_probabilities(spark, small_dir, requests):
    rows = model_audit.review_routing_job(spark, small_dir).collect()
    assert len(rows) == len({r["loan_id"] for r in rows}) == requests.count()
    decided = [r for r in rows if r["needs_review"] is not None]
    assert 0 < len(decided) < len(rows) and all(0 <= r["probability_review"] <= 1 for r in rows)
    assert math.isclose(sum(r["probability_review"] for r in decided) / len(decided), sum(r["needs_review"] for r in decided) / len(decided), abs_tol=0.01)


def test_names_of_columns_change_nothing(requests):
    table = replace(model_audit.REVIEWED_REQUESTS, fill={"loan_amount": 100.0})  # other medians are learned
    new = {c: f"`{c}` of.{i} features" for i, c in enumerate([table.id, table.label, *table.categorical, *table.continuous])}
    renamed = requests.select(*(F.col(c).alias(n) for c, n in new.items()), F.lit("clash").alias("features"), F.lit(1).alias("label"))
    other = described_model.TableDescription(new[table.id], new[table.label], [new[c] for c in table.categorical],
                                             [new[c] for c in table.continuous], {new["loan_amount"]: 100.0})
    results = []
    for rows, description in ((requests, table), (renamed, other)):
        fitted = described_model.fit(rows, description)
        results.append({r["id"]: r["probability"] for r in described_model.probabilities(fitted, rows, description).collect()})
    assert results[0].keys() == results[1].keys()
    assert all(math.isclose(p, results[1][i], rel_tol=1e-9) for i, p in results[0].items())


def test_a_table_without_known_labels_is_refused(requests):
    with pytest.raises(ValueError, match="known"):
        described_model.fit(requests.where("needs_review IS NULL"), model_audit.REVIEWED_REQUESTS)


def test_graded_fold_changes_nothing_in_its_model(spark, small_dir):
    history = latest_by_key(read_table(spark, small_dir, "loan_applications"), "loan_id", "received_at")
    dirs = [fresh_path(spark, "test_audit") for _ in range(2)]
    graded = model_audit.audit_history(history, dirs[0]).persist()
    own = graded.where("fold = 0").select("loan_id", F.lit(True).alias("own"))
    changed = history.join(own, "loan_id", "left").withColumns({
        "gender": F.when(F.col("own"), "O'Neil").otherwise(F.col("gender")),
        "applicant_income": F.when(F.col("own"), 1).otherwise(F.col("applicant_income"))}).drop("own")
    model_audit.audit_history(changed, dirs[1])
    fills, fitted = zip(*(({tuple(r) for r in spark.read.parquet(f"{d}/fill_values/fold=0").collect()}, PipelineModel.load(f"{d}/model/0")) for d in dirs))
    others = history.where(F.col("loan_status").isin("Y", "N")).join(own, "loan_id", "left_anti")
    assert fills[0] == fills[1] == {tuple(r) for r in fill_values(others, TEXT_CATEGORIES, ["credit_history"], MEASURES).collect()}
    weights = [next(s for s in m.stages if isinstance(s, LogisticRegressionModel)).coefficients.toArray() for m in fitted]
    assert abs(weights[0] - weights[1]).max() < 1e-9
    again = {r["loan_id"]: r["probability_y"] for r in model.score(fitted[0], history.join(own, "loan_id", "left_semi"), ["loan_id"]).collect()}
    first = {r["loan_id"]: r for r in graded.where("fold = 0").collect()}
    assert again.keys() == first.keys()
    for i, row in first.items():
        assert math.isclose(row["probability_y"], again[i], rel_tol=1e-9)
        assert math.isclose(row["surprise"], -math.log(again[i] if row["loan_status"] == "Y" else 1 - again[i]), rel_tol=1e-6)


def test_all_models_without_an_input_are_fitted_in_the_same_passes(spark, small_dir, monkeypatch):
    passes = []
    sums = logistic_grid._sums
    monkeypatch.setattr(logistic_grid, "_sums", lambda *a: passes.append(1) or sums(*a))
    latest = latest_by_key(read_table(spark, small_dir, "loan_applications"), "loan_id", "received_at").where(F.col("loan_status").isin("Y", "N"))
    found = {r["score"]: r for r in model_audit.input_necessity(latest, latest)}
    assert len(found) == 10 and len(passes) <= 12
    assert max(found.values(), key=lambda r: r["difference"])["score"] == "score credit_history"
