"""Validation and normalisation of raw application rows.

Category text is trimmed and matched case-insensitively to its canonical
levels; blank text becomes NULL.  A row is rejected for each rule it breaks,
and the reasons travel with it into a quarantine table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import canonical_level, is_blank
from lendwise.spec import CANONICAL_LEVELS, LABEL, MONEY_MEASURES



def normalised_columns(df: DataFrame, levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS) -> dict[str, Column]:
    """Canonical spelling of every category column present in ``df``."""
    return {c: canonical_level(F.col(c), lv) for c, lv in levels.items() if c in df.columns}


def rule_checks(df: DataFrame, levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS,
                label: str | None = LABEL) -> dict[str, Column]:
    """One boolean column per rejection rule, true when the row breaks it."""
    unknown = F.lit(False)
    for c, lv in levels.items():
        if c not in df.columns:
            continue
        raw = F.col(c)
        broken = raw.isNotNull() & ~is_blank(raw) & canonical_level(raw, lv).isNull()
        unknown = unknown | broken
    checks = {"unknown_level": unknown}
    if label is not None and label in df.columns:
        checks["missing_label"] = F.col(label).isNull() | is_blank(F.col(label))
    negative = F.lit(False)
    for c in MONEY_MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    checks["negative_amount"] = negative
    checks["bad_term"] = F.coalesce(F.col("loan_amount_term") <= 0, F.lit(False))
    checks["bad_credit_history"] = F.coalesce(~F.col("credit_history").isin(0, 1), F.lit(False))
    return checks


def reject_reasons(df: DataFrame, levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS,
                   label: str | None = LABEL) -> Column:
    """Comma-separated names of the rules a row breaks; empty when it passes."""
    checks = rule_checks(df, levels, label)
    return F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in checks.items()])


def validate(df: DataFrame, levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS,
             label: str | None = LABEL) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(clean, rejected)``.

    Clean rows carry canonical category spellings and otherwise unchanged
    values.  Rejected rows keep their raw values and gain ``reject_reason``.
    """
    tagged = df.withColumn("reject_reason", reject_reasons(df, levels, label))
    clean = (tagged.where(F.col("reject_reason") == "").drop("reject_reason")
             .withColumns(normalised_columns(df, levels)).select(*df.columns))
    rejected = tagged.where(F.col("reject_reason") != "")
    return clean, rejected


def reason_counts(df: DataFrame, levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS,
                  label: str | None = LABEL) -> DataFrame:
    """Rows breaking each rule (a row breaking several counts under each), every rule listed."""
    checks = rule_checks(df, levels, label)
    wide = df.agg(*[F.count_if(flag).alias(name) for name, flag in checks.items()])
    structs = [F.struct(F.lit(name).alias("reason"), F.col(name).cast("bigint").alias("n_rows"))
               for name in checks]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def level_audit(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                levels: Mapping[str, Sequence[str]] = CANONICAL_LEVELS) -> DataFrame:
    """Every raw spelling per table and column, its canonical level and row count.

    Raw values are counted first; the canonical spelling is then derived once
    per distinct spelling rather than once per row.
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in columns[name] if c in df.columns]
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*structs)).alias("_a"))
                     .select("table_name", "_a.*"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    canonical = F.lit(None).cast("string")
    for c in sorted({c for cols in columns.values() for c in cols}):
        canonical = F.when(F.col("column_name") == F.lit(c), canonical_level(F.col("raw_value"), levels[c])) \
            .otherwise(canonical)
    return counts.select("table_name", "column_name", "raw_value", canonical.alias("canonical"),
                         F.coalesce(F.col("raw_value") == canonical, F.lit(False)).alias("exact_match"),
                         F.col("n").cast("bigint").alias("n"))
