"""Column expressions: canonical spellings, preset fills, power transform, buckets,
UTC calendar fields and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.spec import PRESET, Preset

# The white-space characters trimmed from category text: blank, tab, line feed,
# carriage return, vertical tab and form feed.
_EDGE_SPACE = " \t\n\r\u000b\f"


def strip_edges(col: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks), keeping inner text."""
    return F.trim(col, F.lit(_EDGE_SPACE))


def canonical_level(col: Column, levels: Sequence[str]) -> Column:
    """Canonical spelling of a raw category value, or NULL.

    The value is trimmed and matched case-insensitively against ``levels``; a
    NULL, blank or unmatched value gives NULL.
    """
    key = F.lower(strip_edges(col))
    out = F.lit(None).cast("string")
    for level in reversed(list(levels)):
        out = F.when(key == F.lit(level.lower()), F.lit(level)).otherwise(out)
    return out


def is_blank(col: Column) -> Column:
    """True when a non-NULL text value is empty after trimming."""
    return col.isNotNull() & (strip_edges(col) == F.lit(""))


def power(col: Column, exponent: float) -> Column:
    """``col ** exponent``; a negative base (NaN) or NULL gives 0.0."""
    raised = F.pow(col.cast("double"), F.lit(exponent))
    return F.coalesce(F.nanvl(raised, F.lit(0.0)), F.lit(0.0))


def term_bucket(col: Column, splits: Sequence[float] = PRESET.term_splits) -> Column:
    """Left-closed bucket index of ``col`` over ``splits``; NULL stays NULL.

    Same numbering as ``pyspark.ml.feature.Bucketizer`` with the same splits.
    """
    x = col.cast("double")
    inner = list(splits)[1:-1]
    out = F.lit(float(len(inner)))
    for i in reversed(range(len(inner))):
        out = F.when(x < F.lit(inner[i]), F.lit(float(i))).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def preset_fill_sql(preset: Preset = PRESET) -> dict[str, str]:
    """SQL expressions of the preset fill, keyed by the column they replace.

    Text NULLs get the preset level (no trimming or case change); credit history
    and the three money measures become doubles; the term stays an integer.
    The same text serves DataFrame code and the model's SQL transformer, so
    training, batch scoring and streaming scoring clean rows identically.
    """
    out: dict[str, str] = {}
    for name, value in preset.text_fill.items():
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        out[name] = f"coalesce({name}, '{text}')"
    out["credit_history"] = f"coalesce(CAST(credit_history AS DOUBLE), {float(preset.credit_history_fill)!r})"
    term = preset.term_fill
    out["loan_amount_term"] = f"coalesce(loan_amount_term, {int(term) if term == int(term) else f'{term!r}D'})"
    for name, value in preset.income_fill.items():
        out[name] = f"coalesce(CAST({name} AS DOUBLE), {float(value)!r})"
    return out


def powered_sql(preset: Preset = PRESET) -> dict[str, str]:
    """SQL of the power-transformed filled money measures; a negative base gives 0.0."""
    filled = preset_fill_sql(preset)
    return {f"{preset.power_prefix}{name}":
            f"coalesce(nanvl(pow({filled[name]}, {float(preset.power_exponent)!r}), 0D), 0D)"
            for name in preset.income_fill}


def preset_fill_columns(preset: Preset = PRESET) -> dict[str, Column]:
    """Filled, model-ready columns of the preset, keyed by output name."""
    return {name: F.expr(sql) for name, sql in preset_fill_sql(preset).items()}


def powered_columns(preset: Preset = PRESET) -> dict[str, Column]:
    """Power-transformed filled measures, named with the preset's prefix."""
    return {name: F.expr(sql) for name, sql in powered_sql(preset).items()}


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def utc_date(col: Column, spark: SparkSession) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col, session_zone(spark)))


def utc_month(col: Column, spark: SparkSession) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(col, spark), "month")


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3600.0 * 1e6)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(renamed[k])))
    return joined.drop(*renamed.values())


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    One cheap count settles the size; a larger side is returned as is, and the
    join falls back to a shuffle (or to adaptive execution's own choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
