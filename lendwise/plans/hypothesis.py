"""Which applicant attributes relate to the outcome: independence tests,
contingency tables, approval-rate breakdowns, single-attribute AUC and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import term_bucket, utc_month
from lendwise.operators import cleaning, independence, statistics
from lendwise.operators.ranking import roc_auc
from lendwise.sources.tables import read_table
from lendwise.workspace import materialize
from lendwise.spec import LABEL, MEASURES, OUTCOMES, PRESET, TESTED_LEVELS

TESTED_FEATURES = list(TESTED_LEVELS)
CATEGORY_FEATURES = ["gender", "married", "dependents", "education", "self_employed", "property_area",
                     "credit_history"]
SELECTOR_CANDIDATES = ["gender", "married", "dependents", "education", "self_employed", "property_area",
                       "credit_history", "term_bucket"]
DRIFT_FEATURES = ["gender", "married", "dependents", "education", "self_employed", "property_area",
                  "credit_history", "loan_amount_term"]
AUC_SCORES = ["applicant_income", "coapplicant_income", "loan_amount", "credit_history"]


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _applications(spark, data_dir).where(F.col(LABEL).isin(*OUTCOMES))


def status_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome-by-level counts behind the seven tests, empty cells as 0."""
    table = independence.outcome_table(_applications(spark, data_dir), TESTED_LEVELS)
    return independence.contingency_long(table)


def independence_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hypothesis job: Pearson chi-square test of each attribute against the outcome."""
    table = independence.outcome_table(_applications(spark, data_dir), TESTED_LEVELS)
    return independence.chi_square_tests(table, features=TESTED_FEATURES)


def feature_verdicts(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Keep an attribute when its independence p-value is below ``alpha``."""
    tests = independence_test_job(spark, data_dir)
    return tests.select("feature", "p_value", (F.col("p_value") < F.lit(alpha)).alias("keep"))


def independence_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independence tests repeated within each property area."""
    df = _applications(spark, data_dir).where(F.col("property_area").isNotNull())
    levels = {f: lv for f, lv in TESTED_LEVELS.items() if f != "property_area"}
    table = independence.outcome_table(df, levels, group_cols=["property_area"])
    groups = df.select("property_area").distinct()
    return independence.chi_square_tests(table, group_cols=["property_area"], features=list(levels),
                                         groups=groups)


def status_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome by property area as a wide table, as the hypothesis job pivots it."""
    return independence.contingency_wide(_applications(spark, data_dir), "property_area",
                                         TESTED_LEVELS["property_area"])


def chi_select_ranking(spark: SparkSession, data_dir: str, k: int = PRESET.selector_top_k,
                       tie_below: float = 1e-12) -> DataFrame:
    """Rank the eight model candidates by chi-square p-value on filled rows; mark the top ``k``."""
    cleaned = cleaning.clean(_labelled(spark, data_dir)).withColumn(
        "term_bucket", term_bucket(F.col("loan_amount_term")))
    table = independence.outcome_table(cleaned, {f: None for f in SELECTOR_CANDIDATES})
    tests = independence.chi_square_tests(table, features=SELECTOR_CANDIDATES)
    order = F.create_map(*[x for i, f in enumerate(SELECTOR_CANDIDATES) for x in (F.lit(f), F.lit(i))])
    p_rank = F.when(F.col("p_value") < F.lit(tie_below), F.lit(0.0)).otherwise(F.col("p_value"))
    ranked = tests.withColumn("rank", F.row_number().over(
        Window.orderBy(p_rank, order[F.col("feature")])).cast("int"))
    return ranked.select("feature", "statistic", "dof", "p_value", "rank",
                         (F.col("rank") <= F.lit(k)).alias("selected"))


def approval_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome shares per raw level of each categorical attribute (NULL its own level)."""
    long = independence.long_levels(_labelled(spark, data_dir), CATEGORY_FEATURES)
    counts = long.groupBy("feature", "level", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    level_total = F.sum("n").over(Window.partitionBy("feature", "level"))
    return counts.select("feature", "level", LABEL, "n", (F.col("n") / level_total).alias("share"))


def approval_rate_by_income_bin(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Approval rate over ``bins`` equal-width bins of each measure.

    Rows collapse to distinct values with their counts first; that table is
    materialised once and gives both the ranges and the binned counts.
    """
    df = _labelled(spark, data_dir)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in MEASURES]
    values = materialize(
        df.select(F.col(LABEL), F.explode(F.array(*structs)).alias("_m"))
        .select("_m.column_name", "_m.x", LABEL).where(F.col("x").isNotNull())
        .groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_n"),
                                         F.count_if(F.col(LABEL) == "Y").alias("_y")))
    bounds = values.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo")) / width).cast("int") + 1
    binned = values.join(F.broadcast(bounds), "column_name").select(
        "column_name", "_n", "_y", "lo", "hi",
        F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("column_name", "bin", "lo", "hi").agg(
        F.sum("_n").alias("n"), F.sum("_y").alias("n_approved"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return counts.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * step).alias("bin_low"),
        (F.col("lo") + F.col("bin") * step).alias("bin_high"),
        F.col("n").cast("bigint").alias("n"), F.col("n_approved").cast("bigint").alias("n_approved"),
        (F.col("n_approved") / F.col("n")).alias("approval_rate"))


def approval_rate_by_term_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate per raw loan-term bucket of the model's splits (NULL term its own row)."""
    df = _labelled(spark, data_dir).select(
        term_bucket(F.col("loan_amount_term")).cast("int").alias("term_bucket"), LABEL)
    return df.groupBy("term_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(LABEL) == "Y").cast("bigint").alias("n_approved")).withColumn(
        "approval_rate", F.col("n_approved") / F.col("n"))


def approval_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate by property area and education, with area subtotals and a grand total."""
    df = _labelled(spark, data_dir)
    out = df.rollup("property_area", "education").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(LABEL) == "Y").cast("bigint").alias("n_approved"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return out.select(level.alias("grouping_level"), "property_area", "education", "n", "n_approved",
                      (F.col("n_approved") / F.col("n")).alias("approval_rate"))


def label_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, rejected and unlabelled applications per month of submission."""
    df = _applications(spark, data_dir)
    out = df.groupBy(utc_month(F.col("submitted_at"), spark).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col(LABEL) == "Y").cast("bigint").alias("n_y"),
        F.count_if(F.col(LABEL) == "N").cast("bigint").alias("n_n"))
    decided = F.col("n_y") + F.col("n_n")
    return out.select("month", "n_rows", "n_y", "n_n", (F.col("n_rows") - decided).alias("n_other"),
                      F.when(decided > 0, F.col("n_y") / decided).alias("approval_rate"))


def income_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of single raw attributes as approval scores, a model-free baseline."""
    df = _labelled(spark, data_dir)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("score")) for c in AUC_SCORES]
    long = df.select(F.col(LABEL), F.explode(F.array(*structs)).alias("_s")).select(
        "_s.column_name", "_s.score", LABEL)
    found = roc_auc(long, "score", F.col(LABEL) == "Y", ["column_name"])
    columns = spark.createDataFrame([(c,) for c in AUC_SCORES], "column_name string")  # also those without a value
    return columns.join(found, "column_name", "left").fillna(0, ["n_pos", "n_neg"])


def train_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each attribute, labelled versus awaiting decision."""
    return statistics.psi_by_feature(_applications(spark, data_dir),
                                     read_table(spark, data_dir, "score_requests"), DRIFT_FEATURES)
