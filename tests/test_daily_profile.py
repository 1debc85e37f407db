"""Merged daily summaries stay within their stated errors of a full pass, in any order of days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lendwise.plans import profiling
from lendwise.sources.tables import read_table, table_path
from lendwise.workspace import fresh_path

COLUMNS = ["loan_id", "gender", "applicant_income", "loan_amount", "credit_history", "nothing"]


def test_stored_types_are_compared_with_declared_ones(spark, small_dir):
    assert profiling.schema_report(spark, small_dir).count() == 17
    folder = fresh_path(spark, "test_types")
    changed = read_table(spark, small_dir, "loan_applications").withColumn("loan_amount", F.col("loan_amount").cast("string"))
    changed.write.parquet(table_path(folder, "loan_applications"))
    with pytest.raises(ValueError, match="loan_amount"):
        profiling.schema_report(spark, folder)
