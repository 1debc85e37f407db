"""Check incoming tables against their declared types and rules before other jobs use them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import workspace
from lendwise.functions.columns import bounded_broadcast, canonical_level
from lendwise.plans.branches import MAX_BROADCAST_BRANCHES
from lendwise.sources.tables import table_path
from lendwise.spec import CANONICAL_LEVELS, MONEY_MEASURES, SCHEMAS

KNOWN_BRANCH = "known_branch"


@dataclass(frozen=True)
class TableRules:
    """What a table promises: SQL conditions that values must keep, the levels of its categories,
    and the columns that are always filled."""
    required: Sequence[str]
    conditions: Mapping[str, str] = field(default_factory=dict)
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)


_REQUEST_CONDITIONS = {**{c: f"{c} >= 0" for c in MONEY_MEASURES}, "loan_amount_term": "loan_amount_term > 0",
                       "credit_history": "credit_history IN (0, 1)", "branch_id": KNOWN_BRANCH,
                       "received_at": "received_at >= submitted_at"}
_REQUEST_REQUIRED = ("loan_id", "submitted_at", "received_at")

RULES = {
    "loan_applications": TableRules(_REQUEST_REQUIRED, _REQUEST_CONDITIONS, CANONICAL_LEVELS),
    "score_requests": TableRules(_REQUEST_REQUIRED, _REQUEST_CONDITIONS, {c: v for c, v in CANONICAL_LEVELS.items() if c != "loan_status"}),
    "loan_outcomes": TableRules(SCHEMAS["loan_outcomes"].names, levels={
        "loan_status": CANONICAL_LEVELS["loan_status"], "decision_source": ["underwriting", "manual_review", "auto_rule"]}),
    "branches": TableRules([c for c in SCHEMAS["branches"].names if c not in ("property_area", "closed_on")], levels={
        "property_area": CANONICAL_LEVELS["property_area"], "channel": ["online", "branch", "broker"]}),
}


def column_report(table: DataFrame, name: str, declared: T.StructType, rules: TableRules) -> DataFrame:
    """One row per declared column: whether its type is right, rows, NULLs, values that break its
    rule, and whether it passes.  All counts come from one pass over the table.

    An absent column counts as NULL in every row; a column of another type, or a rule that needs
    one, isn't checked for invalid values.
    """
    stored = {f.name: f.dataType for f in table.schema}
    right = {f.name for f in declared if stored.get(f.name) == f.dataType}

    def invalid(column: str) -> Column:
        kept = F.lit(True)
        if column in right and column in rules.levels:
            kept = canonical_level(F.col(column), rules.levels[column]).isNotNull()
        elif column in right and column in rules.conditions and (column != "received_at" or "submitted_at" in right):
            kept = F.coalesce(F.expr(rules.conditions[column]), F.lit(column != "branch_id"))
        return F.col(column).isNotNull() & ~kept if column in stored else F.lit(False)

    counts = table.agg(F.count("*").alias("n_rows"), F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(c in right).alias("type_ok"), F.lit(c in rules.required).alias("required"),
        F.count_if(F.col(c).isNull() if c in stored else F.lit(True)).alias("n_null"),
        F.count_if(invalid(c)).alias("n_invalid")) for c in declared.names]).alias("columns"))
    passed = F.col("type_ok") & (F.col("n_invalid") == 0) & (~F.col("required") | (F.col("n_null") == 0))
    return counts.select("n_rows", F.inline("columns")).select(
        F.lit(name).alias("table_name"), "column_name", "type_ok", "n_rows", "n_null", "n_invalid", passed.alias("passed"))


def feed_quality_gate(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Report on every declared column of the four incoming tables.

    The report is written to ``out_path``, replacing an earlier one.  Then the job fails if a
    declared column is absent or is stored with another type, since other jobs can't read it.
    """
    out_path = out_path or workspace.stable_path(spark, "feed_quality_gate", data_dir)
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in RULES}
    branches = tables["branches"]
    report = None
    for name, table in tables.items():
        if KNOWN_BRANCH in RULES[name].conditions.values() and "branch_id" in table.columns and "branch_id" in branches.columns:
            known = branches.select("branch_id").distinct().withColumn(KNOWN_BRANCH, F.lit(True))
            table = table.join(bounded_broadcast(known, MAX_BROADCAST_BRANCHES), "branch_id", "left")
        elif KNOWN_BRANCH in RULES[name].conditions.values():
            table = table.withColumn(KNOWN_BRANCH, F.lit(False))
        part = column_report(table, name, SCHEMAS[name], RULES[name])
        report = part if report is None else report.unionByName(part)
    report.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    wrong = [f"{r['table_name']}.{r['column_name']}" for r in written.where("NOT type_ok").collect()]
    if wrong:
        raise ValueError(f"absent or stored with another type: {', '.join(sorted(wrong))}; see {out_path}")
    return written
