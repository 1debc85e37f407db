"""Fairness, drift and backlog figures on small rows, and the extended training history."""

import math

import pytest

from lendwise.operators import versions
from lendwise.plans import feed_gate, modelling, monitoring, scoring
from lendwise.plans.outcomes import extend_training_history
from lendwise.sources.tables import read_table


def test_fairness_compares_levels_within_equal_credit_history(spark):
    # Made-up applicants: (gender, credit history, approved, how many).
    cells = [("Male", 1, True, 6), (" male", 1, False, 2), ("Female", 1, True, 3), ("FEMALE", 1, False, 3),
             ("Male", None, True, 1), ("Male", None, False, 4), ("Female", None, True, 1), ("Female", None, False, 2),
             ("other", 1, True, 5), (None, 1, True, 5)]
    rows = [("history", yes, gender, None, credit) for gender, credit, yes, n in cells for _ in range(n)]
    loans = spark.createDataFrame(rows, "basis string, approved boolean, gender string, married string, credit_history int")
    found = {r["level"]: r for r in monitoring.approval_fairness(loans).collect()}
    assert set(found) == {"Male", "Female"}
    male, female = found["Male"], found["Female"]
    assert (male["n"], male["n_approved"], female["n"], female["n_approved"]) == (13, 7, 9, 4)
    assert male["odds_ratio"] == pytest.approx((6 * 3 / 14 + 1 * 2 / 8) / (2 * 3 / 14 + 4 * 1 / 8))
    assert male["odds_ratio"] * female["odds_ratio"] == pytest.approx(1)
    assert male["impact_ratio"] == 1 and female["impact_ratio"] == pytest.approx((4 / 9) / (7 / 13))


def test_fairness_without_the_other_level_has_no_odds_ratio(spark):
    loans = spark.createDataFrame([("history", False, "Male", None, 1)],
                                  "basis string, approved boolean, gender string, married string, credit_history int")
    row = monitoring.approval_fairness(loans).first()
    assert row["approval_rate"] == 0 and row["impact_ratio"] is None and row["odds_ratio"] is None


def test_drift_is_zero_only_for_equal_counts(spark):
    loans = spark.createDataFrame([(1, "Y", "N"), (1, "N", "Y"), (None, "Y", "N"), (None, "Y", "Y")],
                                  "branch_id long, predicted string, actual string")
    found = {r["branch_id"]: r for r in monitoring.outcome_drift(loans, "branch_id").collect()}
    assert found[1]["psi"] == 0
    p, q = 2.5 / 3, 1.5 / 3
    assert found[None]["psi"] == pytest.approx((q - p) * math.log(q / p) + (p - q) * math.log((1 - q) / (1 - p)))


def test_history_holds_old_and_added_loans_after_every_run(spark, odd_dir, tmp_path):
    for _ in range(2):
        added = extend_training_history(spark, odd_dir, str(tmp_path))
        history = spark.read.parquet(str(tmp_path / "history"))
        assert history.count() == read_table(spark, odd_dir, "loan_applications").count() + added.count()
    set_aside = spark.read.parquet(str(tmp_path / "set_aside"))
    assert set_aside.join(added, "loan_id").isEmpty()


def test_gate_counts_values_that_break_rules(spark):
    # Made-up rows: the second breaks a rule in most columns.
    table = spark.sql("""
        SELECT 'a' AS loan_id, ' male' AS gender, 5 AS applicant_income, 1 AS credit_history, 7L AS branch_id, true AS known_branch,
               TIMESTAMP '2024-01-01' AS submitted_at, TIMESTAMP '2024-01-02' AS received_at, 12L AS loan_amount
        UNION ALL SELECT NULL, ' ', -5, 2, 8L, NULL, TIMESTAMP '2024-01-03', TIMESTAMP '2024-01-02', -12L""")
    declared = feed_gate.SCHEMAS["score_requests"]
    report = feed_gate.column_report(table, "score_requests", declared, feed_gate.RULES["score_requests"])
    found = {r["column_name"]: (r["type_ok"], r["n_null"], r["n_invalid"], r["passed"]) for r in report.collect()}
    assert list(found) == declared.names
    assert found["loan_id"] == (True, 1, 0, False)
    for column in ("gender", "applicant_income", "credit_history", "branch_id", "received_at"):
        assert found[column] == (True, 0, 1, False), column
    assert found["submitted_at"] == (True, 0, 0, True)
    assert found["loan_amount"] == (False, 0, 0, False)  # stored as bigint
    assert found["married"] == (False, 2, 0, False)  # absent


def test_gate_fails_on_a_missing_column_after_writing_its_report(spark, small_dir, tmp_path):
    for name in feed_gate.RULES:
        table = read_table(spark, small_dir, name)
        table.drop("decision_source").limit(50).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    with pytest.raises(ValueError, match="loan_outcomes.decision_source"):
        feed_gate.feed_quality_gate(spark, str(tmp_path / "in"), str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).where("NOT type_ok").count() == 1


def test_scored_rows_bring_their_own_columns_and_no_free_text(spark, small_dir):
    assert "remarks" not in modelling.latest_requests(spark, small_dir).columns
    latest = versions.latest_by_key(read_table(spark, small_dir, "score_requests"), "loan_id", "received_at")
    scored = scoring.batch_score_job(spark, small_dir, keep=["branch_id", "gender"])
    columns = ["loan_id", "received_at", "branch_id", "gender"]
    assert scored.count() == latest.count() > 0
    assert scored.select(*columns).exceptAll(latest.select(*columns)).isEmpty()
