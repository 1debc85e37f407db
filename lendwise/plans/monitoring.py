"""Watch the lending process: the queue of open requests, outcomes by branch against the
model's predictions, and approval between groups of applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import bounded_broadcast, canonical_level, utc_date
from lendwise.operators import versions
from lendwise.plans.branches import MAX_BROADCAST_BRANCHES
from lendwise.plans.outcomes import current_decisions
from lendwise.plans.scoring import batch_score_job
from lendwise.sources.tables import read_table
from lendwise.spec import CANONICAL_LEVELS, LABEL, OUTCOMES

#: Attributes whose two levels the fairness audit compares.
AUDITED = ("gender", "married")


def pending_backlog_daily(spark: SparkSession, data_dir: str, old_hours: int = 30 * 24) -> DataFrame:
    """New, closed and open requests per UTC day, and those open for more than ``old_hours``.

    A loan opens when its first request arrives and closes with its first decision.  Every loan
    becomes up to four changes of a daily count; only the daily sums are accumulated.
    """
    opened = read_table(spark, data_dir, "score_requests").groupBy("loan_id").agg(F.min("received_at").alias("opened_at"))
    decided = read_table(spark, data_dir, "loan_outcomes").groupBy("loan_id").agg(F.min("decided_at").alias("decided_at"))
    loans = opened.join(decided, "loan_id", "left").select(
        utc_date(F.col("opened_at"), spark).alias("opened"),
        utc_date(F.col("opened_at") + F.make_dt_interval(hours=F.lit(old_hours)), spark).alias("old"),
        F.when(F.col("decided_at").isNotNull(), utc_date(F.greatest("opened_at", "decided_at"), spark)).alias("closed"))
    grows_old = F.col("closed").isNull() | (F.col("closed") > F.col("old"))
    changes = loans.select(F.explode(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("new"), F.lit(0).alias("closed"), F.lit(0).alias("old")),
        F.struct(F.col("closed").alias("day"), F.lit(0).alias("new"), F.lit(1).alias("closed"), F.lit(0).alias("old")),
        F.struct(F.when(grows_old, F.col("old")).alias("day"), F.lit(0).alias("new"), F.lit(0).alias("closed"), F.lit(1).alias("old")),
        F.struct(F.when(grows_old, F.col("closed")).alias("day"), F.lit(0).alias("new"), F.lit(0).alias("closed"), F.lit(-1).alias("old")),
    )).alias("c")).select("c.*").where("day IS NOT NULL")
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("new", "closed", "old")])
    span = opened.agg(F.min("opened_at").alias("first"), F.max("opened_at").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence(utc_date(F.col("first"), spark), utc_date(F.col("last"), spark))).alias("day"))
    so_far = Window.orderBy("day")  # one row a day, however many loans
    filled = days.join(daily, "day", "left").fillna(0)
    return filled.select("day", F.col("new").alias("n_new"), F.col("closed").alias("n_closed"),
                         F.sum(F.col("new") - F.col("closed")).over(so_far).alias("n_open"),
                         F.sum("old").over(so_far).alias("n_open_30_days"))


def _scored_requests(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The deployed model's prediction for every pending loan, with columns of the row it scored."""
    scored = batch_score_job(spark, data_dir, keep=columns).where(F.col("loan_id").isNotNull())
    return scored.select("loan_id", "received_at", *columns, F.col(LABEL).alias("predicted"))


def outcome_drift(loans: DataFrame, group: str) -> DataFrame:
    """Population stability of ``predicted`` against ``actual`` outcomes for each value of ``group``.

    Shares are smoothed by half a loan for each outcome, so empty outcomes stay finite; the index
    is 0 when as many loans were predicted Y as decided Y.  NULL is one group.
    """
    counts = loans.groupBy(group).agg(F.count("*").alias("n_loans"), F.count_if(F.col("predicted") == "Y").alias("n_predicted_y"),
                                      F.count_if(F.col("actual") == "Y").alias("n_decided_y"))
    p, q = ((F.col(c) + 0.5) / (F.col("n_loans") + 1) for c in ("n_predicted_y", "n_decided_y"))
    return counts.withColumn("psi", (q - p) * (F.ln(q / p) - F.ln((1 - q) / (1 - p))))


def branch_outcome_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far later decisions depart from the deployed model's predictions, per branch."""
    decided = current_decisions(read_table(spark, data_dir, "loan_outcomes")).select("loan_id", F.col(LABEL).alias("actual"))
    drift = outcome_drift(_scored_requests(spark, data_dir, ["branch_id"]).join(decided, "loan_id"), "branch_id")
    names = bounded_broadcast(read_table(spark, data_dir, "branches").select("branch_id", "branch_name"), MAX_BROADCAST_BRANCHES)
    return drift.join(names, "branch_id", "left").select("branch_id", "branch_name", "n_loans", "n_predicted_y", "n_decided_y", "psi")


def approval_fairness(loans: DataFrame, basis: str = "basis", approved: str = "approved", stratum: str = "credit_history",
                      attributes: tuple[str, ...] = AUDITED) -> DataFrame:
    """Approval of each attribute's levels, for every ``basis`` of comparison.

    ``impact_ratio`` is the approval rate over the attribute's highest.  ``odds_ratio`` compares a
    level with the other one within equal values of ``stratum`` (Mantel-Haenszel), NULL being a
    value too.  Other spellings of a level count as the level; unknown and NULL levels are left out.
    Either ratio is NULL where its divisor is 0.
    """
    levels = F.array(*[F.struct(F.lit(a).alias("attribute"), canonical_level(F.col(a), CANONICAL_LEVELS[a]).alias("level")) for a in attributes])
    cells = (loans.select(basis, F.col(stratum).alias("stratum"), F.col(approved).alias("yes"), F.explode(levels).alias("l"))
             .where("l.level IS NOT NULL").groupBy(basis, "l.attribute", "l.level", "stratum")
             .agg(F.count_if("yes").alias("a"), F.count_if(~F.col("yes")).alias("b")))
    # From here on there is one row for each level and stratum.
    both = Window.partitionBy(basis, "attribute", "stratum")
    compared = cells.withColumns({"c": F.sum("a").over(both) - F.col("a"), "d": F.sum("b").over(both) - F.col("b")})
    total = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    rates = compared.groupBy(basis, "attribute", "level").agg(
        F.sum(F.col("a") + F.col("b")).alias("n"), F.sum("a").alias("n_approved"),
        F.sum(F.col("a") * F.col("d") / total).alias("for"), F.sum(F.col("b") * F.col("c") / total).alias("against"),
    ).withColumn("approval_rate", F.col("n_approved") / F.col("n"))
    highest = F.max("approval_rate").over(Window.partitionBy(basis, "attribute"))
    return rates.select(basis, "attribute", "level", "n", "n_approved", "approval_rate",
                        F.try_divide("approval_rate", highest).alias("impact_ratio"), F.try_divide("for", "against").alias("odds_ratio"))


def approval_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval between genders and between married and unmarried applicants at equal
    credit history: in past outcomes (``history``) and in the deployed model's predictions (``model``)."""
    inputs = [*AUDITED, "credit_history"]
    past = versions.latest_by_key(read_table(spark, data_dir, "loan_applications").select("loan_id", "received_at", LABEL, *inputs),
                                  "loan_id", "received_at").where(F.col(LABEL).isin(*OUTCOMES))
    history = past.select(F.lit("history").alias("basis"), (F.col(LABEL) == "Y").alias("approved"), *inputs)
    predicted = _scored_requests(spark, data_dir, inputs).select(F.lit("model").alias("basis"), (F.col("predicted") == "Y").alias("approved"), *inputs)
    return approval_fairness(history.unionByName(predicted))
