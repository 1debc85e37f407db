"""Branch-level reports: volume and approval, unknown branches, daily intake.

The branch list is small and does not grow with the data, so it is broadcast
to the large tables after a size check; the large side is first reduced by a
map-side combined aggregation wherever the result allows, so the hot online
branch never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import bounded_broadcast, utc_date, utc_month
from lendwise.operators.encoding import outcome_codes
from lendwise.operators.splitting import fold_of
from lendwise.operators.versions import latest_by_key
from lendwise.sources.tables import read_table
from lendwise.spec import LABEL, OUTCOMES, POSITIVE_OUTCOME, PRESET

MAX_BROADCAST_BRANCHES = 100_000


def branch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branches, broadcast when joined if they are as few as expected."""
    return bounded_broadcast(read_table(spark, data_dir, "branches"), MAX_BROADCAST_BRANCHES)


def approval_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, approvals and approval rate per branch, with names."""
    apps = read_table(spark, data_dir, "loan_applications")
    per_branch = apps.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(LABEL).isin("Y", "N")).alias("n_labelled"),
        F.count_if(F.col(LABEL) == "Y").alias("n_approved"))
    branches = branch_list(spark, data_dir).select("branch_id", "branch_name", "channel")
    return (per_branch.join(branches, "branch_id", "left")
            .select("branch_id", "branch_name", "channel",
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_labelled").cast("bigint").alias("n_labelled"),
                    F.col("n_approved").cast("bigint").alias("n_approved"),
                    F.when(F.col("n_labelled") > 0, F.col("n_approved") / F.col("n_labelled"))
                    .alias("approval_rate")))


def top_branches_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` known branches with the most distinct labelled loans."""
    apps = read_table(spark, data_dir, "loan_applications").select("loan_id", "branch_id")
    branches = branch_list(spark, data_dir).select("branch_id", "branch_code")
    known = apps.join(branches.select("branch_id"), "branch_id", "left_semi")
    counts = known.groupBy("branch_id").agg(F.count_distinct("loan_id").alias("n_loans"))
    top = counts.orderBy(F.col("n_loans").desc(), F.col("branch_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_loans").desc(), F.col("branch_id").asc())).cast("int"))
    return (ranked.join(branches, "branch_id", "left")
            .select("rank", "branch_id", "branch_code", F.col("n_loans").cast("bigint").alias("n_loans")))


def unknown_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL branch ids, per table, that the branch list does not know."""
    branches = branch_list(spark, data_dir).select("branch_id")
    parts = []
    for name in ("loan_applications", "score_requests"):
        df = read_table(spark, data_dir, name).select("loan_id", "branch_id").where(F.col("branch_id").isNotNull())
        unknown = df.join(branches, "branch_id", "left_anti")
        parts.append(unknown.groupBy("branch_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("loan_id").cast("bigint").alias("n_loans"))
            .select(F.lit(name).alias("table_name"), "branch_id", "n_rows", "n_loans"))
    return parts[0].unionByName(parts[1])


def daily_intake_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans and rows submitted per UTC day and channel, both tables together."""
    cols = ["loan_id", "branch_id", "submitted_at"]
    union = (read_table(spark, data_dir, "loan_applications").select(*cols)
             .unionByName(read_table(spark, data_dir, "score_requests").select(*cols)))
    branches = branch_list(spark, data_dir).select("branch_id", "channel")
    tagged = union.join(branches, "branch_id", "left").select(
        utc_date(F.col("submitted_at"), spark).alias("day"), "channel", "loan_id")
    return tagged.groupBy("day", "channel").agg(
        F.count_distinct("loan_id").cast("bigint").alias("n_loans"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def approval_rate_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly labelled volume and approval rate per channel, to watch channel mix drift.

    Months are UTC months of submission; rows whose branch is NULL or unknown
    form the NULL channel.  Repeats are counted as stored.
    """
    apps = read_table(spark, data_dir, "loan_applications").select("branch_id", "submitted_at", LABEL)
    per_branch = apps.groupBy("branch_id", utc_month(F.col("submitted_at"), spark).alias("month")).agg(
        F.count_if(F.col(LABEL).isin("Y", "N")).alias("n_labelled"),
        F.count_if(F.col(LABEL) == "Y").alias("n_approved"))
    branches = branch_list(spark, data_dir).select("branch_id", "channel")
    per_channel = per_branch.join(branches, "branch_id", "left").groupBy("month", "channel").agg(
        F.sum("n_labelled").cast("bigint").alias("n_labelled"), F.sum("n_approved").cast("bigint").alias("n_approved"))
    return per_channel.select("month", "channel", "n_labelled", "n_approved",
                              F.when(F.col("n_labelled") > 0, F.col("n_approved") / F.col("n_labelled"))
                              .alias("approval_rate"))


def branch_approval_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval rate of each loan's branch as a model input, learned without the loan's own outcome."""
    columns = ["loan_id", "branch_id", "received_at"]
    history = latest_by_key(read_table(spark, data_dir, "loan_applications").select(*columns, LABEL), "loan_id", "received_at")
    known = history.where(F.col(LABEL).isin(*OUTCOMES)).select(
        "loan_id", "branch_id", fold_of(F.col("loan_id"), PRESET.fold_seed, PRESET.num_folds).alias("fold"),
        (F.col(LABEL) == POSITIVE_OUTCOME).alias("approved"))
    requests = latest_by_key(read_table(spark, data_dir, "score_requests").select(*columns), "loan_id", "received_at")
    coded = outcome_codes(known, requests.select("loan_id", "branch_id"), "branch_id", "approved", "fold")
    return coded.select(F.when(F.col("fold").isNull(), "request").otherwise("history").alias("source"), "loan_id", "branch_id", "fold",
                        F.col("n_level").alias("n_branch"), "code")
