"""From CSV files in the original layout to a CSV of predictions."""

import pytest

from lendwise.plans import csv_files
from lendwise.plans.hypothesis import independence_test_job
from lendwise.sources.csv_io import read_application_csv, read_csv, write_csv
from lendwise.sources.tables import read_table
from lendwise.spec import Preset
from lendwise.workspace import fresh_path
from tests.support import assert_same_rows

SMALL = Preset(reg_params=(0.01,), elastic_net_params=(0.1,), num_folds=2)


def test_predicts_every_pending_loan_and_keeps_the_reports(spark, small_dir):
    labelled = csv_files.with_csv_headers(read_table(spark, small_dir, "loan_applications"))
    pending = csv_files.with_csv_headers(read_table(spark, small_dir, "score_requests").dropDuplicates(["loan_id"]))
    assert labelled.columns[-1] == "Loan_Status" and "Loan_Status" not in pending.columns
    paths = [write_csv(df.select(*reversed(df.columns)).repartition(3), fresh_path(spark, "test_csv")) for df in (labelled, pending)]
    out = fresh_path(spark, "test_csv_out")
    report = csv_files.predict_from_csv(spark, *paths, out, preset=SMALL)
    rows = read_csv(spark, out).collect()
    assert list(rows[0].asDict()) == ["Loan_ID", "Loan_Status"]
    assert sorted(r["Loan_ID"] for r in rows) == sorted(r["Loan_ID"] for r in pending.collect())
    assert {r["Loan_Status"] for r in rows} <= {"Y", "N"}
    assert_same_rows(spark.read.parquet(f"{report['report_dir']}/independence").collect(),
                     independence_test_job(spark, small_dir).collect())
    holdout = spark.read.parquet(f"{report['report_dir']}/holdout").first()
    assert (holdout["auc"], holdout["reg_param"]) == (report["auc"], 0.01)


def test_an_existing_target_stops_the_job_before_it_reads_anything(spark):
    out = write_csv(spark.range(1), fresh_path(spark, "test_csv_out"))
    with pytest.raises(FileExistsError):
        csv_files.predict_from_csv(spark, "/no/such/labelled", "/no/such/pending", out)


def test_empty_text_and_null_stay_apart(spark, tmp_path):
    # Made-up rows in the original layout, columns out of order.
    (tmp_path / "loans.csv").write_text('Gender,Loan_ID,Dependents,LoanAmount\n"",X1,3+,\n,X2,,90\n')
    rows = read_application_csv(spark, str(tmp_path / "loans.csv")).collect()
    assert [tuple(r) for r in rows] == [("", "X1", "3+", None), (None, "X2", None, 90)]
