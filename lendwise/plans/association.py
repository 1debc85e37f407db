"""How measures and attributes relate to the outcome, in ranges and branch by branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.exact_test import exact_test
from lendwise.operators.independence import count_column, outcome_table
from lendwise.operators.joint_outliers import joint_outliers
from lendwise.operators.steady_bins import steady_bins as cut_steadily
from lendwise.operators.versions import latest_by_key
from lendwise.sources.tables import read_table
from lendwise.spec import LABEL, MEASURES, NEGATIVE_OUTCOME, OUTCOMES, POSITIVE_OUTCOME, PRESET, TESTED_LEVELS


def latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled application once, as last received, without the clerks' remarks."""
    return latest_by_key(read_table(spark, data_dir, "loan_applications").drop("remarks"), "loan_id", "received_at")


def steady_approval_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of each measure across which approval steadily rises or falls."""
    decided = latest_applications(spark, data_dir).where(F.col(LABEL).isin(*OUTCOMES))
    return cut_steadily(decided, MEASURES, F.col(LABEL) == POSITIVE_OUTCOME)


def branch_independence_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an attribute is related to the outcome within a branch, however small the branch is."""
    loans = latest_applications(spark, data_dir).where("branch_id IS NOT NULL")
    table = outcome_table(loans, TESTED_LEVELS, group_cols=["branch_id"])
    yes, no = (F.col(count_column(o)) for o in (POSITIVE_OUTCOME, NEGATIVE_OUTCOME))
    tests = table.groupBy("branch_id", "feature").agg(F.sum(yes + no).alias("n"), F.collect_list(F.struct(yes.alias("y"), no.alias("n"))).alias("levels"))
    return tests.withColumn("test", exact_test(F.col("levels.y"), F.col("levels.n"))).select("branch_id", "feature", "n", "test.*")


def joint_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose household income and amount are unusual together, such as a large loan on a small
    income."""
    household = F.col("applicant_income").cast("long") + F.col("coapplicant_income")
    loans = latest_applications(spark, data_dir).select("loan_id", household.alias("household_income"), "loan_amount").where(
        "household_income >= 0 AND loan_amount >= 0")
    raised = loans.withColumns({c: F.pow(F.col(name).cast("double"), F.lit(PRESET.power_exponent)) for c, name in (("x", "household_income"), ("y", "loan_amount"))})
    return joint_outliers(raised, "x", "y").select("loan_id", "household_income", "loan_amount", "distance", "outside_fence")
