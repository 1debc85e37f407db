"""The loan model: a Spark ML pipeline that cleans raw rows, encodes and selects
features, and fits a penalised logistic regression; with per-fold tuning.

Cleaning runs inside the pipeline (a SQL transformer with the preset's fill and
power transform), so a saved model scores raw rows in batch or in a stream
exactly as it scored them in training.  The label dictionary is fixed before
any fit, so encoding, decoding and every fold agree on which outcome is class 1.
"""

from __future__ import annotations

import itertools
import logging
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (Bucketizer, IndexToString, SQLTransformer, StringIndexer,
                                StringIndexerModel, UnivariateFeatureSelector, UnivariateFeatureSelectorModel,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import powered_sql, preset_fill_sql, term_bucket
from lendwise.operators.coded_rows import CountedIndexer, CountedSelector, code_rows, fold_reader, level_counts, unpack_rows
from lendwise.operators.logistic_grid import Penalty, fit_grid, grid_auc
from lendwise.spec import LABEL, POSITIVE_OUTCOME, PRESET, TEXT_CATEGORIES, Preset

log = logging.getLogger(__name__)

FILLED = "filled_"
INDEX_COLUMNS = [f"{c}_idx" for c in TEXT_CATEGORIES]
CANDIDATE_COLUMNS = [*INDEX_COLUMNS, f"{FILLED}credit_history", "term_bucket"]
CANDIDATE_NAMES = [*INDEX_COLUMNS, "credit_history", "term_bucket"]
INCOME_INPUTS = ["cube_root_applicant_income", "cube_root_coapplicant_income"]


def cleaning_statement(preset: Preset = PRESET) -> str:
    """SQL of the in-pipeline clean: filled copies of the inputs and the powered measures."""
    parts = [f"{sql} AS {FILLED}{name}" for name, sql in preset_fill_sql(preset).items()]
    parts += [f"{sql} AS {name}" for name, sql in powered_sql(preset).items()]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def encoding_stages(labels: Sequence[str], preset: Preset = PRESET, label: str = LABEL) -> list:
    """Clean, index the six categories, bucket the term and index the label."""
    return [
        SQLTransformer(statement=cleaning_statement(preset)),
        StringIndexer(inputCols=[f"{FILLED}{c}" for c in TEXT_CATEGORIES], outputCols=INDEX_COLUMNS,
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        Bucketizer(inputCol=f"{FILLED}loan_amount_term", outputCol="term_bucket",
                   splits=list(preset.term_splits), handleInvalid="keep"),
        StringIndexerModel.from_labels(list(labels), inputCol=label, outputCol="label", handleInvalid="error"),
    ]


def feature_stages(labels: Sequence[str], preset: Preset = PRESET, label: str = LABEL) -> list:
    """Encoding, chi-square selection of the top categorical candidates, final assembly."""
    return encoding_stages(labels, preset, label) + [
        VectorAssembler(inputCols=CANDIDATE_COLUMNS, outputCol="candidates"),
        UnivariateFeatureSelector(featuresCol="candidates", outputCol="selected", labelCol="label",
                                  selectionMode="numTopFeatures")
        .setFeatureType("categorical").setLabelType("categorical")
        .setSelectionThreshold(float(preset.selector_top_k)),
        VectorAssembler(inputCols=["selected", *INCOME_INPUTS], outputCol="features"),
    ]


def classifier(preset: Preset = PRESET, reg_param: float = 0.0, elastic_net_param: float = 0.0,
               max_iter: int | None = None) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", family="binomial",
                              maxIter=max_iter or preset.max_iter, regParam=reg_param,
                              elasticNetParam=elastic_net_param)


def decoder(labels: Sequence[str]) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol="predicted_status", labels=list(labels))


def grid(preset: Preset = PRESET) -> list[tuple[float, float]]:
    """The tuning grid as (reg_param, elastic_net_param) points, reg varying slowest."""
    return list(itertools.product(preset.reg_params, preset.elastic_net_params))


@dataclass
class TuningResult:
    metrics: list[tuple[float, float, float, bool]]
    best: tuple[float, float]


@dataclass
class TrainingRows:
    """Cleaned rows as ``coded_rows`` keeps them: counted ``cells``, ``blocks`` of codes and the ``known`` levels."""

    cells: DataFrame
    blocks: DataFrame
    known: dict[str, list[str]]
    fold_col: str


_TEXTS = [f"{FILLED}{c}" for c in TEXT_CATEGORIES]
_NUMBERS = [c for c in CANDIDATE_COLUMNS if c not in INDEX_COLUMNS]
_MEASURES = [*_NUMBERS, *INCOME_INPUTS]


@contextmanager
def coded(train: DataFrame, labels: Sequence[str], preset: Preset = PRESET, fold_col: str = "fold") -> Iterator[TrainingRows]:
    """Clean and code ``train`` once for any number of fits; only counts and codes are cached.  Rows
    without a fold are left out of tuning, and all are if there is no ``fold_col``."""
    if fold_col not in train.columns:
        train = train.withColumn(fold_col, F.lit(None).cast("int"))
    clean = SQLTransformer(statement=cleaning_statement(preset)).transform(train)
    clean = clean.withColumn("term_bucket", term_bucket(F.col(f"{FILLED}loan_amount_term"), preset.term_splits))
    cells = clean.groupBy(fold_col, LABEL, *_TEXTS, *_NUMBERS).agg(F.count(F.lit(1)).alias("n"))
    # Every fold reads the counts a few times; more parts than cores would only add tasks.
    cells = cells.coalesce(train.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    known = {c: sorted(r["level"] for r in rows) for c, rows in level_counts(cells, _TEXTS).items()}
    blocks = code_rows(clean, fold_col, {LABEL: list(labels)} | known, _MEASURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield TrainingRows(cells, blocks, known, fold_col)
    finally:
        blocks.unpersist()
        cells.unpersist()


def _learn_inputs(rows: TrainingRows, cells: DataFrame, preset: Preset) -> tuple[list[StringIndexerModel], VectorAssembler, list]:
    """Dictionaries and kept inputs as learned from ``cells``, and where ``fold_reader`` finds these inputs."""
    stages = [CountedIndexer(_TEXTS, INDEX_COLUMNS), CountedSelector(CANDIDATE_COLUMNS, [*_TEXTS, *_NUMBERS], LABEL, preset.selector_top_k)]
    indexer, selected = Pipeline(stages=stages).fit(cells).stages
    inputs = {c: (j, None) for j, c in enumerate(_MEASURES)}
    for j, (column, text, stage) in enumerate(zip(INDEX_COLUMNS, _TEXTS, indexer.stages)):
        places = {level: float(i) for i, level in enumerate(stage.labels)}
        inputs[column] = 2 + j, np.array([places.get(level, float(len(places))) for level in rows.known[text]])
    return indexer.stages, selected, [inputs[c] for c in [*selected.getInputCols(), *INCOME_INPUTS]]


def tune(train: DataFrame, fold_col: str, labels: Sequence[str], preset: Preset = PRESET,
         parallelism: int = 8, concurrent_folds: int = 2) -> TuningResult:
    """Mean ROC AUC over folds for each grid point (see ``tune_coded``)."""
    with coded(train, labels, preset, fold_col) as rows:
        return tune_coded(rows, preset, parallelism, concurrent_folds)


def tune_coded(rows: TrainingRows, preset: Preset = PRESET, parallelism: int = 8, concurrent_folds: int = 2) -> TuningResult:
    """Mean ROC AUC over folds for each grid point.

    Per fold, the dictionaries and the choice of inputs are learned from that fold's training rows
    only; up to ``concurrent_folds`` folds, and no more than ``parallelism``, are worked on together.
    All points of the grid are fitted on a fold in the same few passes over its rows, and graded by
    exact ROC AUC of their raw scores on the held-out fold.
    """
    points = grid(preset)

    def grade(k: int) -> list[float]:
        _, _, used = _learn_inputs(rows, rows.cells.where(F.col(rows.fold_col) != k), preset)
        fit_rows, held_out = (fold_reader(k, side, used, 1 + len(_TEXTS)) for side in (False, True))
        weights = fit_grid(rows.blocks, [Penalty(*p) for p in points], preset.max_iter, fit_rows)
        return grid_auc(rows.blocks, weights, read=held_out)

    started = time.monotonic()
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, concurrent_folds))) as pool:
        aucs = list(pool.map(grade, range(preset.num_folds)))
    log.info("tuning: %d fits graded in %.1fs", len(aucs) * len(points), time.monotonic() - started)
    means = [sum(of_point) / len(of_point) for of_point in zip(*aucs)]
    best_g = max(range(len(points)), key=lambda g: (means[g], -g))
    metrics = [(p[0], p[1], means[g], g == best_g) for g, p in enumerate(points)]
    return TuningResult(metrics=metrics, best=points[best_g])


def fit_pipeline(train: DataFrame, labels: Sequence[str], reg_param: float, elastic_net_param: float,
                 preset: Preset = PRESET) -> PipelineModel:
    """Fit the whole pipeline (features, classifier, decoder) on ``train``."""
    with coded(train, labels, preset) as rows:
        return fit_coded(rows, labels, reg_param, elastic_net_param, preset)


def fit_coded(rows: TrainingRows, labels: Sequence[str], reg_param: float, elastic_net_param: float,
              preset: Preset = PRESET) -> PipelineModel:
    """The pipeline that ``feature_stages``, classifier and decoder give when fitted on the same rows.

    Its dictionaries and inputs come from the counts and its classifier from the codes, so no stage
    cleans and encodes the rows again.
    """
    indexers, selected, used = _learn_inputs(rows, rows.cells, preset)
    features = unpack_rows(rows.blocks, fold_reader(None, False, used, 1 + len(_TEXTS)))
    fitted = classifier(preset, reg_param, elastic_net_param).fit(features.select("label", array_to_vector("features").alias("features")))
    clean, _, bucket, label = encoding_stages(labels, preset)
    assembled = VectorAssembler(inputCols=["selected", *INCOME_INPUTS], outputCol="features")
    return PipelineModel([clean, *indexers, bucket, label, selected, assembled, fitted, decoder(labels)])


def positive_index(model: PipelineModel, positive: str = POSITIVE_OUTCOME) -> int:
    """Class index of ``positive`` in a fitted pipeline's label dictionary."""
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels()).index(positive)
    raise ValueError("pipeline has no label decoder")


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str],
          positive: str = POSITIVE_OUTCOME) -> DataFrame:
    """Score raw rows: ``keep`` columns, predicted ``loan_status`` and ``probability_y``."""
    pos = positive_index(model, positive)
    out = model.transform(rows)
    return out.select(*keep, F.col("predicted_status").alias("loan_status"),
                      vector_to_array("probability")[pos].alias("probability_y"))


def chosen_params(model: PipelineModel) -> tuple[float, float]:
    """(reg_param, elastic_net_param) of the pipeline's classifier, found by type."""
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel):
            return stage.getRegParam(), stage.getElasticNetParam()
    raise ValueError("pipeline has no logistic regression")


def coefficients_by_input(model_: PipelineModel) -> list[tuple[str, float]]:
    """The classifier's intercept and coefficients named by model input.

    The kept candidates stand in candidate order, followed by the two income inputs.  They are the
    inputs of the stage that assembles ``selected``, or what a selector kept (its
    ``selectedFeatures`` are ranked, its output vector is not).
    """
    classifier_ = next(s for s in model_.stages if isinstance(s, LogisticRegressionModel))
    stage = next(s for s in model_.stages if isinstance(s, (UnivariateFeatureSelectorModel, VectorAssembler)) and s.getOutputCol() == "selected")
    if isinstance(stage, VectorAssembler):
        kept = [CANDIDATE_NAMES[CANDIDATE_COLUMNS.index(c)] for c in stage.getInputCols()]
    else:
        kept = [CANDIDATE_NAMES[i] for i in sorted(stage.selectedFeatures)]
    names = kept + INCOME_INPUTS
    values = [("intercept", float(classifier_.intercept))]
    values += [(n, float(c)) for n, c in zip(names, classifier_.coefficients.toArray())]
    return values
