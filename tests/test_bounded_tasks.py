"""What one task has to hold or read does not grow with the table."""

from pyspark.sql import functions as F

from lendwise.operators import profile
from lendwise.plans.quality import counted_rows
from lendwise.sources.csv_io import read_csv, write_csv
from lendwise.sources.tables import read_table
from lendwise.spec import LOAN_APPLICATIONS_SCHEMA
from lendwise.workspace import fresh_path
from tests.support import assert_same_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_columns_are_counted_one_by_one(spark, small_dir):
    applications = read_table(spark, small_dir, "loan_applications")
    assert "Expand" not in _plan(profile.column_roles(applications))


def test_rows_are_dealt_out_before_repeats_are_combined(spark, small_dir):
    applications = read_table(spark, small_dir, "loan_applications")
    counted = counted_rows(applications.unionAll(applications.limit(10)))
    plan = _plan(counted_rows(applications))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert counted.agg(F.sum("_copies")).first()[0] == applications.count() + 10
    assert counted.count() == applications.distinct().count()


def test_csv_export_has_files_of_bounded_length(spark, small_dir):
    applications = read_table(spark, small_dir, "loan_applications").coalesce(1)
    path = write_csv(applications, fresh_path(spark, "test_csv_files"), rows_per_file=500)
    assert len(spark.read.text(path).inputFiles()) == -(-applications.count() // 500)
    assert_same_rows(read_csv(spark, path, LOAN_APPLICATIONS_SCHEMA).collect(), applications.collect())
