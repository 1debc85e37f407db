"""The preset clean: fill missing values and add power-transformed measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import powered_columns, preset_fill_columns
from lendwise.spec import LABEL, PRESET, Preset

CLEAN_COLUMNS = ["gender", "married", "dependents", "education", "credit_history", "self_employed",
                 "property_area", "loan_amount_term"]


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL and NaN in each column of ``values`` by its constant; other values and columns stay."""
    kinds = dict(df.dtypes)
    filled = {}
    for name, value in values.items():
        known = F.col(name).isNotNull() & ~F.isnan(name) if kinds[name] in ("double", "float") else F.col(name).isNotNull()
        filled[name] = F.when(known, F.col(name)).otherwise(F.lit(value).cast(kinds[name]))
    return df.withColumns(filled)


def clean(df: DataFrame, preset: Preset = PRESET, keep: tuple[str, ...] = ("loan_id", "received_at"),
          label: str | None = LABEL) -> DataFrame:
    """Model-ready rows: one output row per input row, text as stored.

    Returns ``keep`` columns, the label (if present), the filled categories,
    credit history and term, and the power-transformed money measures.
    """
    filled = preset_fill_columns(preset)
    cols = [F.col(c) for c in keep]
    if label is not None and label in df.columns:
        cols.append(F.col(label))
    cols += [filled[c].alias(c) for c in CLEAN_COLUMNS]
    cols += [expr.alias(name) for name, expr in powered_columns(preset).items()]
    return df.select(*cols)
