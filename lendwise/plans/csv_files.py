"""The whole application on CSV files in the original upstream layout.

    python -m lendwise.plans.csv_files LABELLED PENDING OUT [--reports FOLDER]

Tests which attributes relate to the outcome, tunes and fits the loan model on the labelled
files, and writes a predicted outcome for every loan of the pending ones.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from lendwise import workspace
from lendwise.operators import independence, model
from lendwise.plans.modelling import tune_and_grade, write_holdout
from lendwise.sources.csv_io import APPLICATION_CSV_HEADERS, read_application_csv, write_csv
from lendwise.sources.damaged_csv import take_in
from lendwise.spec import PRESET, SCORE_REQUESTS_SCHEMA, TESTED_LEVELS, Preset

log = logging.getLogger(__name__)


def with_csv_headers(df: DataFrame) -> DataFrame:
    """The columns of ``df`` that application CSV files hold, under the names of their header line."""
    return df.select(*(df[c].alias(h) for h, c in APPLICATION_CSV_HEADERS.items() if c in df.columns))


def predict_from_csv(spark: SparkSession, labelled_path: str, pending_path: str, out_path: str,
                     report_dir: str | None = None, preset: Preset = PRESET) -> dict:
    """Train on the labelled files and write ``Loan_ID, Loan_Status`` for each row of the pending ones.

    ``out_path`` must not exist; that is checked before training starts.  ``report_dir`` (a fresh
    folder by default) gets two small tables: ``independence``, the chi-square test of every
    attribute, and ``holdout``, the AUC on loans kept out of training with the chosen parameters.
    Returns the latter as a dict, with the folder as ``report_dir``.
    """
    if workspace.path_kind(spark, out_path):
        raise FileExistsError(f"{out_path} exists")
    report_dir = report_dir or workspace.fresh_path(spark, "predict_from_csv")
    labelled = read_application_csv(spark, labelled_path)
    pending = read_application_csv(spark, pending_path)
    tests = independence.chi_square_tests(independence.outcome_table(labelled, TESTED_LEVELS), features=list(TESTED_LEVELS))
    tests.write.mode("overwrite").parquet(f"{report_dir}/independence")
    fitted, _, report = tune_and_grade(labelled, preset)
    write_holdout(spark, report, f"{report_dir}/holdout")
    write_csv(with_csv_headers(model.score(fitted, pending, ["loan_id"])), out_path)
    report["report_dir"] = report_dir
    log.info("predictions from CSV: %s", report)
    return report


def take_in_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Take in deliveries of loans awaiting a decision, whose files may hold damaged records."""
    schema = with_csv_headers(spark.createDataFrame([], SCORE_REQUESTS_SCHEMA)).schema
    return take_in(spark, folder, out_dir or workspace.fresh_path(spark, "damaged_csv_intake"), schema)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendwise.plans.csv_files", description="Predict loan outcomes from CSV files.")
    parser.add_argument("labelled", help="CSV file or folder of decided loans, with Loan_Status")
    parser.add_argument("pending", help="CSV file or folder of loans awaiting a decision")
    parser.add_argument("out", help="new folder for the predictions")
    parser.add_argument("--reports", help="folder for the test and hold-out reports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lendwise csv_files").getOrCreate()
    report = predict_from_csv(spark, args.labelled, args.pending, args.out, args.reports)
    spark.read.parquet(f"{report['report_dir']}/independence").show(truncate=False)
    print(report)


if __name__ == "__main__":
    main()
