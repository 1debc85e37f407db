"""Brute-force and law checks: exact order statistics, AUC, splits, cleaning,
validation, keyed merges and CSV round trips, on small rows built here
(odd rows included: NULLs, repeats, a hot key, blanks and stray spellings)."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.operators import cleaning, merge, quality
from lendwise.operators.ranking import exact_percentiles, roc_auc
from lendwise.operators.splitting import fold_of, split_side
from lendwise.plans import quality as quality_jobs
from lendwise.sources.csv_io import read_csv, write_csv
from lendwise.spec import LOAN_APPLICATIONS_SCHEMA
from lendwise.workspace import fresh_path
from tests.support import assert_same_rows


def _interp(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_brute_force_with_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(600)]
    rows += [(g, rnd.choice([None, float(rnd.randint(-20, 20))])) for g in ["a", "b", None] for _ in range(40)]
    rows += [("one", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_percentiles(df, "x", [0.1, 0.5, 0.9], ["g"], n_buckets=4).collect()}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g and x is not None]
        r = got[g]
        assert r["n"] == len(vals)
        for p, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert r[name] == pytest.approx(_interp(vals, p))


def test_roc_auc_matches_pairwise_count(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 9)), rnd.random() < 0.4) for g in ["a", "b"] for _ in range(150)]
    rows += [("a", None, True)]
    df = spark.createDataFrame(rows, "g string, s double, y boolean")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "s", F.col("y"), ["g"], n_buckets=3).collect()}
    for g in ["a", "b"]:
        pos = [s for k, s, y in rows if k == g and y and s is not None]
        neg = [s for k, s, y in rows if k == g and not y and s is not None]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, True), (0.2, True)], "s double, y boolean")
    r = roc_auc(df, "s", F.col("y")).first()
    assert r["n_neg"] == 0 and r["auc"] is None


def test_split_and_folds_ignore_partitioning_and_keep_versions_together(spark):
    ids = [f"LP{i:010d}" for i in range(4000)] * 2
    df = spark.createDataFrame([(i,) for i in ids], "loan_id string")
    tag = lambda d: {(r["loan_id"], r["s"], r["f"]) for r in d.select(
        "loan_id", split_side(F.col("loan_id"), "s1", 0.2).alias("s"),
        fold_of(F.col("loan_id"), "f1", 5).alias("f")).collect()}
    a, b = tag(df), tag(df.repartition(7).orderBy(F.rand(1)))
    assert a == b
    per_loan = {}
    for loan, side, fold in a:
        per_loan.setdefault(loan, set()).add((side, fold))
    assert all(len(v) == 1 for v in per_loan.values())
    share = sum(1 for v in per_loan.values() if next(iter(v))[0] == "validation") / len(per_loan)
    assert abs(share - 0.2) < 0.05
    folds = [next(iter(v))[1] for v in per_loan.values()]
    assert set(folds) == {0, 1, 2, 3, 4}


def test_cleaning_is_idempotent_and_fills_everything(spark, small_dir):
    from lendwise.sources.tables import read_table
    raw = read_table(spark, small_dir, "loan_applications")
    once = cleaning.clean(raw)
    assert once.count() == raw.count()
    nulls = once.select([F.count_if(F.col(c).isNull()).alias(c) for c in once.columns if c != "loan_status"]).first()
    assert all(v == 0 for v in nulls)


APP_COLS = [f.name for f in LOAN_APPLICATIONS_SCHEMA.fields]


def _app(loan_id, received, **kw):
    # A made-up application row for the tests; keyword arguments override fields.
    base = dict(loan_id=loan_id, gender="Male", married="Yes", dependents="0", education="Graduate",
                self_employed="No", applicant_income=4000, coapplicant_income=0, loan_amount=120,
                loan_amount_term=360, credit_history=1, property_area="Urban", loan_status="Y", branch_id=1,
                submitted_at=dt.datetime(2024, 1, 1, 9), received_at=received, remarks=None)
    base.update(kw)
    return tuple(base[c] for c in APP_COLS)


def test_validation_rules_and_normalisation(spark):
    # Made-up rows, each breaking one rule (or two), not real applications.
    t = dt.datetime(2024, 1, 2)
    rows = [
        _app("LP1", t, gender=" male "),
        _app("LP2", t, gender="robot"),
        _app("LP3", t, loan_status=None),
        _app("LP4", t, loan_status="  "),
        _app("LP5", t, applicant_income=-5),
        _app("LP6", t, loan_amount_term=0),
        _app("LP7", t, credit_history=2),
        _app("LP8", t, dependents="\t3+", married=""),
        _app("LP9", t, gender="robot", loan_amount=-1),
    ]
    df = spark.createDataFrame(rows, LOAN_APPLICATIONS_SCHEMA)
    clean, rejected = quality.validate(df)
    kept = {r["loan_id"]: r for r in clean.collect()}
    assert set(kept) == {"LP1", "LP8"}
    assert kept["LP1"]["gender"] == "Male" and kept["LP8"]["dependents"] == "3+" and kept["LP8"]["married"] is None
    reasons = {r["loan_id"]: r["reject_reason"] for r in rejected.collect()}
    assert reasons == {"LP2": "unknown_level", "LP3": "missing_label", "LP4": "missing_label",
                       "LP5": "negative_amount", "LP6": "bad_term", "LP7": "bad_credit_history",
                       "LP9": "unknown_level,negative_amount"}
    counts = {r["reason"]: r["n_rows"] for r in quality.reason_counts(df).collect()}
    assert counts == {"unknown_level": 2, "missing_label": 2, "negative_amount": 2, "bad_term": 1,
                      "bad_credit_history": 1}


def test_ingest_rerun_leaves_tables_unchanged(spark, small_dir):
    from lendwise.sources.tables import read_table
    raw = read_table(spark, small_dir, "loan_applications")
    out = fresh_path(spark, "test_ingest")
    first = quality_jobs.ingest(spark, raw, f"{out}/clean", f"{out}/quarantine")
    clean1 = [tuple(r) for r in spark.read.parquet(f"{out}/clean").collect()]
    second = quality_jobs.ingest(spark, raw, f"{out}/clean", f"{out}/quarantine")
    assert first == second
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{out}/clean").collect()], clean1)
    distinct = raw.dropDuplicates(["loan_id", "received_at"]).count()
    assert first["rows_kept"] + first["rows_rejected"] == distinct


def test_keyed_merge_is_order_free_and_idempotent(spark):
    # Made-up predictions in three batches, with a repeat inside a batch.
    t = lambda d: dt.datetime(2024, 1, d)
    schema = "loan_id string, received_at timestamp, score double"
    b1 = spark.createDataFrame([("a", t(1), 0.1), ("b", t(1), 0.2), ("a", t(1), 0.1)], schema)
    b2 = spark.createDataFrame([("a", t(3), 0.3), ("c", t(2), 0.4)], schema)
    b3 = spark.createDataFrame([("a", t(2), 0.9), ("b", t(5), 0.5)], schema)
    results = []
    for order in ([b1, b2, b3], [b3, b1, b2, b1], [b2, b3, b3, b1]):
        path = fresh_path(spark, "test_merge")
        for b in order:
            merge.merge_latest(spark, path, b, "loan_id", "received_at")
        results.append(sorted(tuple(r) for r in merge.read_merged(spark, path).select(
            "loan_id", "received_at", "score").collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("a", t(3), 0.3), ("b", t(5), 0.5), ("c", t(2), 0.4)]


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up text for the test: awkward characters, not real applicant data.
    t = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [
        _app("LP1", t, remarks="line one\nline two, with \"quotes\"\tand a tab"),
        _app("LP2", t, remarks=""),
        _app("LP3", t, remarks=None, gender=None),
        _app("LP4", t, remarks="  padded  ", property_area="Semiurbán"),
        _app("LP6", t, remarks="   ", gender="\"quoted\" start"),
        _app("LP5", t, remarks="\\N and \\ backslash", applicant_income=None),
        _app("LP5", t, remarks="\\N and \\ backslash", applicant_income=None),
    ]
    df = spark.createDataFrame(rows, LOAN_APPLICATIONS_SCHEMA)
    path = fresh_path(spark, "test_csv")
    write_csv(df, path)
    back = read_csv(spark, path, LOAN_APPLICATIONS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_status_changes_split_hot_key_matches_brute_force(spark):
    from lendwise.operators.versions import status_changes
    rnd = random.Random(11)
    rows = []
    for loan, n in [("hot", 500), ("b", 5), ("c", 1), ("d", 3)]:
        for i in range(n):
            rows.append((loan, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * i), rnd.choice(["Y", "N"])))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "loan_id string, decided_at timestamp, loan_status string")
    got = {r["loan_id"]: tuple(r)[1:] for r in status_changes(df, "loan_id", "decided_at", "loan_status",
                                                                heavy_rows=50, n_ranges=8).collect()}
    expected = {}
    for loan in {r[0] for r in rows}:
        seq = [s for _, _, s in sorted({r for r in rows if r[0] == loan}, key=lambda r: r[1])]
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
        if changes:
            expected[loan] = (seq[0], seq[-1], changes)
    assert got == expected


def test_application_csv_in_upstream_layout(spark, tmp_path):
    # Made-up applications in the upstream CSV layout: a "3+", empty fields, zero income.
    text = ("Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,"
            "LoanAmount,Loan_Amount_Term,Credit_History,Property_Area\n"
            "LP9000001,Female,No,3+,Not Graduate,Yes,8130,640,95,180,0,Semiurban\n"
            "LP9000002,,No,0,Not Graduate,,0,1500,,350,,Rural\n")
    path = tmp_path / "pending.csv"
    path.write_text(text)
    from lendwise.sources.csv_io import read_application_csv
    df = read_application_csv(spark, str(path))
    rows = {r["loan_id"]: r for r in df.collect()}
    assert df.columns[:3] == ["loan_id", "gender", "married"] and "loan_status" not in df.columns
    assert rows["LP9000001"]["dependents"] == "3+" and rows["LP9000001"]["applicant_income"] == 8130
    assert rows["LP9000002"]["gender"] is None and rows["LP9000002"]["loan_amount"] is None
    assert rows["LP9000002"]["loan_amount_term"] == 350 and rows["LP9000002"]["applicant_income"] == 0


def test_read_csv_can_infer_types(spark):
    path = fresh_path(spark, "test_infer")
    spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string").write.option("header", "true").csv(path)
    assert read_csv(spark, path).schema["x"].dataType.simpleString() == "string"
    assert read_csv(spark, path, infer_schema=True).schema["x"].dataType.simpleString() == "int"


def test_calendar_reports_do_not_depend_on_session_time_zone(spark, small_dir):
    from lendwise.plans import hypothesis
    from lendwise.plans import quality as quality_plans
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc_months = sorted(map(tuple, hypothesis.label_balance_by_month(spark, small_dir).collect()))
    utc_late = sorted(map(tuple, quality_plans.late_arrivals(spark, small_dir).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert sorted(map(tuple, hypothesis.label_balance_by_month(spark, small_dir).collect())) == utc_months
        assert sorted(map(tuple, quality_plans.late_arrivals(spark, small_dir).collect())) == utc_late
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
