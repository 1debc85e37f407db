"""A logistic model for any table, put together from a description of its columns.

The described columns get names of the model's own before anything is fitted, so neither their
names nor other columns of the table can change a result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.learned_fill import LearnedFill
from lendwise.spec import PRESET


@dataclass(frozen=True)
class TableDescription:
    """What a model needs to know of a table.

    ``label`` is true, false or NULL (unknown).  Categories are numbered by falling frequency; a
    missing or new level has a number of its own.  Missing measures get their value in ``fill``, or
    the median of the training rows, and are raised to the power ``exponent``.
    """

    id: str
    label: str
    categorical: Sequence[str] = ()
    continuous: Sequence[str] = ()
    fill: Mapping[str, float] = field(default_factory=dict)
    exponent: float = PRESET.power_exponent


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _inputs(rows: DataFrame, table: TableDescription, *more: Column) -> DataFrame:
    """The described columns of ``rows`` under the model's names, and ``more``."""
    categories = [_quoted(c).cast("string").alias(f"category_{i}") for i, c in enumerate(table.categorical)]
    measures = [_quoted(c).cast("double") for c in table.continuous]
    fixed = [F.coalesce(F.nanvl(m, F.lit(None).cast("double")), F.lit(table.fill.get(c))).alias(f"measure_{i}")
             for i, (c, m) in enumerate(zip(table.continuous, measures))]
    return rows.select(_quoted(table.id).alias("id"), *categories, *fixed, *more)


def _filled(measures: Sequence[str], exponent: float, learned: Mapping[str, str | float]) -> str:
    """SQL that fills and raises the measures; powers of negative numbers count as 0."""
    powers = [f"coalesce(nanvl(pow(coalesce({m}, {float(learned.get(m, 0.0))!r}D), {exponent!r}D), 0D), 0D) AS raised_{m}" for m in measures]
    return ", ".join(["SELECT *", *powers]) + " FROM __THIS__"


def fit(rows: DataFrame, table: TableDescription, reg_param: float = 0.01, elastic_net_param: float = 0.1,
        max_iter: int = 300) -> PipelineModel:
    """Fit the model on all rows whose label is known.  It can be saved, and scores tables of the
    same description."""
    if not table.categorical and not table.continuous:
        raise ValueError("the description names no input columns")
    known = _inputs(rows, table, _quoted(table.label).cast("boolean").cast("double").alias("label")).where("label IS NOT NULL").persist()
    try:
        if known.isEmpty():
            raise ValueError(f"no row has a known {table.label}")
        measures = [f"measure_{i}" for i in range(len(table.continuous))]
        categories = [f"category_{i}" for i in range(len(table.categorical))]
        numbers = [f"{c}_number" for c in categories]
        indexer = [StringIndexer(inputCols=categories, outputCols=numbers, handleInvalid="keep", stringOrderType="frequencyDesc")] if categories else []
        open_ = [m for m, c in zip(measures, table.continuous) if c not in table.fill]
        stages = [
            LearnedFill([], [], open_, lambda learned: _filled(measures, table.exponent, learned)),
            *indexer,
            VectorAssembler(inputCols=[*numbers, *(f"raised_{m}" for m in measures)], outputCol="features"),
            LogisticRegression(family="binomial", regParam=reg_param, elasticNetParam=elastic_net_param, maxIter=max_iter, tol=1e-9),
        ]
        return Pipeline(stages=stages).fit(known)
    finally:
        known.unpersist()


def probabilities(model: PipelineModel, rows: DataFrame, table: TableDescription, *more: Column) -> DataFrame:
    """``id`` and ``probability`` of a true label for every row, and ``more``, columns of ``rows``."""
    kept = [c.alias(f"more_{i}") for i, c in enumerate(more)]
    names = rows.select(*more).columns if more else []
    scored = model.transform(_inputs(rows, table, *kept))
    return scored.select("id", vector_to_array("probability")[1].alias("probability"),
                         *(F.col(f"more_{i}").alias(name) for i, name in enumerate(names)))
