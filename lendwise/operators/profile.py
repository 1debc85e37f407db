"""Column profiles: schema, missing values, summaries, roles, shape, previews.

Each profile is one aggregation pass over the table, however many columns it
covers, followed by an unpivot of the single result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import utc_month

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _unpivot(row_df: DataFrame, names: Sequence[str], fields: Sequence[tuple[str, str]],
             name_col: str = "column_name") -> DataFrame:
    """Turn one wide row of ``<field>__<name>`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{f}__{n}").cast(t).alias(f) for f, t in fields]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, nullable) of a DataFrame's schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def is_missing(col: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns (text is never tested for NaN)."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_counts(df: DataFrame, cols: Sequence[str], stage: str | None = None,
                   filled: dict[str, Column] | None = None) -> DataFrame:
    """Missing values (NULL, and NaN in floating-point columns) per column in one pass.

    Returns ``(stage, column_name, n_rows, n_missing)``.  When ``filled`` maps
    column names to filled expressions, a second stage ``filled`` is counted in
    the same pass (columns without an entry keep their raw count).
    """
    filled = filled or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs.append(F.count_if(is_missing(F.col(c), types[c])).alias(f"raw__{c}"))
        if filled:
            aggs.append(F.count_if(is_missing(filled.get(c, F.col(c)), types[c])).alias(f"filled__{c}"))
    wide = df.agg(*aggs)
    stages = [("raw" if stage is None else stage, "raw")]
    if filled:
        stages.append(("filled", "filled"))
    structs = [F.struct(F.lit(label).alias("stage"), F.lit(c).alias("column_name"),
                        F.col("n_rows").cast("bigint").alias("n_rows"),
                        F.col(f"{prefix}__{c}").cast("bigint").alias("n_missing"))
               for label, prefix in stages for c in cols]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def describe_columns(df: DataFrame, cols: Sequence[str], with_missing: bool = False) -> DataFrame:
    """Count, mean, sample deviation and extremes per column, in one pass.

    Mean and deviation are computed for numeric columns only (text that looks
    numeric is never averaged).  Extremes are returned as text: numeric columns
    compare and print as numbers, text compares by code point, case and blanks kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        numeric = isinstance(types[c], _NUMERIC)
        aggs += [
            F.count(c).alias(f"n_values__{c}"),
            (F.avg(F.col(c).cast("double")) if numeric else F.lit(None).cast("double")).alias(f"mean__{c}"),
            (F.stddev_samp(F.col(c).cast("double")) if numeric else F.lit(None).cast("double")).alias(f"stddev__{c}"),
            F.min(c).cast("string").alias(f"min_text__{c}"),
            F.max(c).cast("string").alias(f"max_text__{c}"),
        ]
    wide = df.agg(*aggs)
    fields = [("n_values", "bigint"), ("mean", "double"), ("stddev", "double"),
              ("min_text", "string"), ("max_text", "string")]
    structs = []
    for c in cols:
        parts = [F.lit(c).alias("column_name")]
        if with_missing:
            parts += [F.col("n_rows").cast("bigint").alias("n_rows"),
                      (F.col("n_rows") - F.col(f"n_values__{c}")).cast("bigint").alias("n_missing")]
        parts += [F.col(f"{f}__{c}").cast(t).alias(f) for f, t in fields]
        structs.append(F.struct(*parts))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def column_roles(df: DataFrame, max_levels: int = 10) -> DataFrame:
    """Exact distinct counts per column and a suggested role.

    ``categorical`` up to ``max_levels`` distinct non-NULL values, otherwise
    ``continuous`` for integral columns, ``temporal`` for dates and timestamps
    and ``text`` for strings.  Advice only: a table spec has the last word.

    Each column is read and counted by itself, so a task holds the distinct
    values of one column and not combinations of all.
    """
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            other = "continuous"
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            other = "temporal"
        else:
            other = "text"
        n = F.col("n_distinct")
        parts.append(df.agg(F.count_distinct(f.name).cast("bigint").alias("n_distinct")).select(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), n,
            F.when(n <= F.lit(max_levels), F.lit("categorical")).otherwise(F.lit(other)).alias("role")))
    return reduce(DataFrame.unionAll, parts)


def approx_distinct_levels(df: DataFrame, rsd: float = 0.025) -> DataFrame:
    """HyperLogLog++ distinct estimates and exact non-NULL counts per column, in one pass.

    The default precision (2048 registers, about 2.3% standard error) keeps
    the estimate well within 10% while the 17 sketches stay small enough for
    generated code; a finer one slows the aggregation sharply.
    """
    cols = df.columns
    wide = df.agg(*[F.count(c).alias(f"n_values__{c}") for c in cols],
                  *[F.approx_count_distinct(c, rsd).alias(f"n_distinct_approx__{c}") for c in cols])
    return _unpivot(wide, cols, [("n_values", "bigint"), ("n_distinct_approx", "bigint")])


def distribution_shape(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness and excess kurtosis per column (NULL when undefined)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.skewness(x).alias(f"skewness__{c}"),
                 F.kurtosis(x).alias(f"kurtosis__{c}"), F.var_pop(x).alias(f"m2__{c}")]
    wide = df.agg(*aggs)
    structs = []
    for c in cols:
        ok = (F.col(f"n__{c}") > 0) & (F.col(f"m2__{c}") > 0)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n__{c}").cast("bigint").alias("n"),
            F.when(ok, F.col(f"skewness__{c}")).alias("skewness"),
            F.when(ok, F.col(f"kurtosis__{c}")).alias("kurtosis")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """A repeatable first page: the first ``n`` rows in ``order_by`` order (top-k, no full sort)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def missing_field_count(fields: Sequence[str]) -> Column:
    """Number of NULL fields among ``fields``."""
    total = F.lit(0)
    for f in fields:
        total = total + F.col(f).isNull().cast("int")
    return total


def incomplete_rows(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with at least one NULL among ``fields`` and how many are NULL."""
    n = missing_field_count(fields)
    return (df.select(*keep, n.alias("n_missing_fields"))
            .where(F.col("n_missing_fields") > 0))


def missing_patterns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows per combination of NULL fields; the pattern lists them in column order."""
    pattern = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))


def monthly_missing_rates(spark: SparkSession, tables: dict[str, DataFrame], fields: Sequence[str],
                          time_col: str = "submitted_at") -> DataFrame:
    """NULL share per table, UTC month of ``time_col`` and field."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"),
                               utc_month(F.col(time_col), spark).alias("month"), *fields))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    grouped = union.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f"n_missing__{f}") for f in fields])
    structs = [F.struct(F.lit(f).alias("column_name"),
                        F.col(f"n_missing__{f}").cast("bigint").alias("n_missing")) for f in fields]
    return (grouped.select("table_name", "month", F.col("n_rows").cast("bigint").alias("n_rows"),
                           F.explode(F.array(*structs)).alias("_r"))
            .select("table_name", "month", "_r.column_name", "n_rows", "_r.n_missing")
            .withColumn("missing_rate", F.col("n_missing") / F.col("n_rows")))
