"""The modelling job and its parts: dictionaries, encoded rows, split and folds,
closed-form fits, tuning, hold-out grading and the saved model.

The full job (``train_tune_score_job``) saves its model, tuning metrics and
hold-out report under one run folder fixed by the input tables, so scoring and
reporting jobs load what it saved instead of refitting.
"""

from __future__ import annotations

import hashlib
import inspect
import logging
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import __version__, spec, workspace
from lendwise.functions import columns
from lendwise.operators import cleaning, coded_rows, encoding, logistic_grid, model, splitting, versions
from lendwise.operators.ranking import roc_auc
from lendwise.operators.splitting import fold_of, split_side
from lendwise.sources.csv_io import write_csv
from lendwise.sources.tables import read_table
from lendwise.spec import APPLICATION_FIELDS, ENCODED_FEATURES, LABEL, OUTCOMES, PRESET, TEXT_CATEGORIES, Preset

log = logging.getLogger(__name__)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications").where(F.col(LABEL).isin(*OUTCOMES))


def with_split(df: DataFrame, preset: Preset = PRESET) -> DataFrame:
    """Add ``split`` (train/validation) and ``fold`` columns, both fixed by loan_id."""
    return (df.withColumn("split", split_side(F.col("loan_id"), preset.split_seed, preset.validation_share))
            .withColumn("fold", fold_of(F.col("loan_id"), preset.fold_seed, preset.num_folds)))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the six categorical inputs by falling frequency on cleaned labelled rows."""
    clean = cleaning.clean(_labelled(spark, data_dir))
    return encoding.category_dictionary(clean, TEXT_CATEGORIES)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which outcome is class 0 (the more frequent) and which is class 1."""
    return encoding.label_dictionary(read_table(spark, data_dir, "loan_applications"))


def _encoder(spark: SparkSession, data_dir: str, with_label: bool) -> tuple[PipelineModel, list[str]]:
    labelled = _labelled(spark, data_dir)
    labels = encoding.label_order(labelled)
    stages = model.encoding_stages(labels)
    if not with_label:
        stages = stages[:-1]
    return Pipeline(stages=stages).fit(labelled), labels


def score_request_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indices of applications awaiting decision, with the labelled rows' dictionary."""
    encoder, _ = _encoder(spark, data_dir, with_label=False)
    out = encoder.transform(read_table(spark, data_dir, "score_requests"))
    return out.select("loan_id", "received_at", *[F.col(c).cast("double").alias(c) for c in model.INDEX_COLUMNS],
                      F.col(f"{model.FILLED}credit_history").alias("credit_history"),
                      F.col("term_bucket").cast("double").alias("term_bucket"))


def encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows encoded as the ten model inputs (columns) and the class label."""
    encoder, _ = _encoder(spark, data_dir, with_label=True)
    out = encoder.transform(_labelled(spark, data_dir))
    inputs = [*model.CANDIDATE_COLUMNS, *model.INCOME_INPUTS]
    return out.select("loan_id", "received_at", F.col("label").cast("double").alias("label"),
                      *[F.col(c).cast("double").alias(n) for c, n in zip(inputs, ENCODED_FEATURES)])


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows as the feature list (ten doubles, fixed order) and class label."""
    rows = encoded_rows(spark, data_dir)
    return rows.select("loan_id", "received_at", "label",
                       F.array(*[F.col(c) for c in ENCODED_FEATURES]).alias("features"))


def keyed_split(spark: SparkSession, data_dir: str, preset: Preset = PRESET) -> DataFrame:
    """80/20 train/validation side of each labelled loan, fixed by a salted hash of its id."""
    loans = _labelled(spark, data_dir).select("loan_id").distinct()
    return loans.select("loan_id", split_side(F.col("loan_id"), preset.split_seed,
                                              preset.validation_share).alias("split"))


def keyed_folds(spark: SparkSession, data_dir: str, preset: Preset = PRESET) -> DataFrame:
    """Cross-validation fold of each training-side loan, with a salt of its own."""
    loans = keyed_split(spark, data_dir, preset).where(F.col("split") == "train")
    return loans.select("loan_id", fold_of(F.col("loan_id"), preset.fold_seed, preset.num_folds).alias("fold"))


def credit_history_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic fit of refusal (class 1 is N) on credit history alone.

    The rows reduce to four weighted cells (credit history x outcome), and the
    maximum-likelihood fit on those cells equals the fit on all rows.  Without
    all four cells the estimate does not exist and both values are NULL.
    """
    labelled = _labelled(spark, data_dir)
    clean = cleaning.clean(labelled).where(F.col("credit_history").isin(0.0, 1.0))
    cells = (clean.groupBy("credit_history", (F.col(LABEL) == F.lit("N")).cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))).persist()
    try:
        rows = cells.collect()
        n = int(sum(r["weight"] for r in rows))
        intercept = coefficient = None
        if len(rows) == 4:
            assembled = VectorAssembler(inputCols=["credit_history"], outputCol="features").transform(cells)
            fit = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.0,
                                     standardization=False, maxIter=200, tol=1e-12).fit(assembled)
            intercept, coefficient = float(fit.intercept), float(fit.coefficients[0])
    finally:
        cells.unpersist()
    return spark.createDataFrame([(n, intercept, coefficient)], "n bigint, intercept double, coefficient double")


def logistic_coefficients(spark: SparkSession, data_dir: str, reg_param: float = 0.01,
                          elastic_net_param: float = 0.5) -> DataFrame:
    """Elastic-net logistic regression on all ten encoded inputs, fitted to convergence.

    Inputs are standardised by their sample deviation inside the solver and the
    coefficients are reported on the original scale; the intercept is not penalised.
    """
    rows = encoded_rows(spark, data_dir)
    assembled = VectorAssembler(inputCols=ENCODED_FEATURES, outputCol="features").transform(rows) \
        .select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = LogisticRegression(featuresCol="features", labelCol="label", family="binomial", regParam=reg_param,
                                 elasticNetParam=elastic_net_param, standardization=True,
                                 maxIter=1000, tol=1e-12).fit(assembled)
    finally:
        assembled.unpersist()
    values = [(name, float(c)) for name, c in zip(ENCODED_FEATURES, fit.coefficients.toArray())]
    values.append(("intercept", float(fit.intercept)))
    return spark.createDataFrame(values, "feature string, coefficient double")


# ---------------------------------------------------------------------------
# The modelling job
# ---------------------------------------------------------------------------

#: Columns of the labelled table that no model input, label or split comes from.
NOT_LEARNED = ("remarks", "branch_id", "submitted_at", "received_at")


def data_version(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the rows that the model learns from, whatever their order: a corrected
    value changes it, new applications awaiting a decision don't."""
    rows = read_table(spark, data_dir, "loan_applications").drop(*NOT_LEARNED)
    digest = F.xxhash64(*rows.columns)
    # Sums of a third of the digits each stay within a long, which is much faster to add than a decimal.
    thirds = [F.sum(F.shiftrightunsigned(digest, shift).bitwiseAND(F.lit(0x3FFFFF))) for shift in (0, 22, 44)]
    return ":".join(str(value) for value in rows.agg(F.count(F.lit(1)), *thirds).first())


def model_code_version() -> str:
    """A digest of the code that defines the model, so a changed model is never reused."""
    parts = [inspect.getsource(m) for m in (spec, columns, model, coded_rows, logistic_grid, encoding, splitting)]
    parts += [inspect.getsource(f) for f in (tune_and_grade, run_modelling_job)]
    return hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def run_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder of the saved model for these tables and this version of the model code."""
    return workspace.stable_path(spark, "loan_model", data_dir.rstrip("/"), data_version(spark, data_dir), __version__,
                                 model_code_version())


def tune_and_grade(labelled: DataFrame, preset: Preset = PRESET, parallelism: int = 8,
                   concurrent_folds: int = 2) -> tuple[PipelineModel, list[tuple[float, float, float, bool]], dict]:
    """Tune on the training side of ``labelled``, refit there with the winner and grade the rest.

    ``parallelism`` and ``concurrent_folds`` bound the folds that are worked on together.  Tuning and
    the last fit read the same coded rows.

    Returns the fitted pipeline, the metrics of every grid point and a report.
    """
    labelled = labelled.where(F.col(LABEL).isin(*OUTCOMES)).drop(*NOT_LEARNED)
    labels = encoding.label_order(labelled)
    tagged = with_split(labelled, preset)
    validation = tagged.where(F.col("split") == "validation")
    with model.coded(tagged.where(F.col("split") == "train"), labels, preset) as train:
        tuning = model.tune_coded(train, preset, parallelism, concurrent_folds)
        fitted = model.fit_coded(train, labels, *tuning.best, preset=preset)
        n_train = train.cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    graded = fitted.transform(validation).select(vector_to_array("rawPrediction")[1].alias("score"), "label")
    holdout = roc_auc(graded, "score", F.col("label") == 1.0).first()
    return fitted, tuning.metrics, {
        "n_train": n_train, "n_validation": int(holdout["n_pos"] + holdout["n_neg"]), "auc": holdout["auc"],
        "reg_param": tuning.best[0], "elastic_net_param": tuning.best[1], "positive_class": labels[1]}


def latest_requests(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The latest version of every loan awaiting a decision, with the model's raw inputs and ``keep``.

    Other columns, free text among them, would be sorted and sent along with each row for nothing.
    """
    columns = dict.fromkeys(["loan_id", "received_at", *APPLICATION_FIELDS, *keep])
    return versions.latest_by_key(read_table(spark, data_dir, "score_requests").select(*columns), "loan_id", "received_at")


def write_holdout(spark: SparkSession, report: dict, path: str) -> None:
    """Keep the hold-out AUC and the chosen parameters of ``tune_and_grade`` as a table of one row."""
    row = tuple(report[c] for c in ("n_train", "n_validation", "auc", "reg_param", "elastic_net_param"))
    spark.createDataFrame([row], "n_train bigint, n_validation bigint, auc double, reg_param double, "
                                 "elastic_net_param double").write.mode("overwrite").parquet(path)


def run_modelling_job(spark: SparkSession, data_dir: str, run_dir: str, csv_path: str | None = None,
                      preset: Preset = PRESET, parallelism: int = 8,
                      concurrent_folds: int = 2) -> dict:
    """Clean, tune, refit, grade, save and score; returns a report of what it did.

    Writes under ``run_dir``: ``model`` (the fitted pipeline), ``grid_metrics``,
    ``holdout`` and ``predictions`` (one row per loan awaiting decision, from its
    latest version); and the submission CSV to ``csv_path``, which must not exist.
    """
    apps = read_table(spark, data_dir, "loan_applications")
    if csv_path and workspace.path_kind(spark, csv_path):
        raise FileExistsError(f"{csv_path} exists")
    fitted, metrics, report = tune_and_grade(apps, preset, parallelism, concurrent_folds)
    fitted.write().overwrite().save(f"{run_dir}/model")
    spark.createDataFrame(metrics, "reg_param double, elastic_net_param double, mean_auc double, "
                                   "is_best boolean").write.mode("overwrite").parquet(f"{run_dir}/grid_metrics")
    write_holdout(spark, report, f"{run_dir}/holdout")
    predictions = model.score(fitted, latest_requests(spark, data_dir), ["loan_id", "received_at"])
    predictions.write.mode("overwrite").parquet(f"{run_dir}/predictions")
    if csv_path:
        write_csv(spark.read.parquet(f"{run_dir}/predictions").select("loan_id", "loan_status"), csv_path)
        report["csv_path"] = csv_path
    log.info("modelling job: %s", report)
    return report


def ensure_run(spark: SparkSession, data_dir: str) -> str:
    """The run folder of the current tables, running the modelling job if it has no model yet."""
    run_dir = run_folder(spark, data_dir)
    if not workspace.is_written(spark, f"{run_dir}/predictions"):  # the last table that the job writes
        run_modelling_job(spark, data_dir, run_dir)
    return run_dir


def training_rows(spark: SparkSession, data_dir: str, preset: Preset = PRESET) -> DataFrame:
    """The rows that the saved model was trained on."""
    labelled = read_table(spark, data_dir, "loan_applications").where(F.col(LABEL).isin(*OUTCOMES)).drop(*NOT_LEARNED)
    return with_split(labelled, preset).where(F.col("split") == "train")


def fit_again(spark: SparkSession, data_dir: str, preset: Preset = PRESET) -> PipelineModel:
    """Fit the tuned model anew on the training side, without tuning it again; nothing is saved."""
    params = model.chosen_params(PipelineModel.load(f"{ensure_run(spark, data_dir)}/model"))
    return model.fit_pipeline(training_rows(spark, data_dir, preset), encoding.label_order(_labelled(spark, data_dir)), *params, preset=preset)


def train_tune_score_job(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The modelling job: tune on the 80% side, save the model, predict every pending loan.

    Writes loan_id and predicted loan_status as headed CSV to ``csv_path`` (a
    fresh folder by default) and returns the predictions.
    """
    run_dir = run_folder(spark, data_dir)
    csv_path = csv_path or workspace.fresh_path(spark, "train_tune_score_job")
    run_modelling_job(spark, data_dir, run_dir, csv_path)
    return spark.read.parquet(f"{run_dir}/predictions").select("loan_id", "loan_status")


def tuning_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated mean ROC AUC of each grid point, the winner marked."""
    return spark.read.parquet(f"{ensure_run(spark, data_dir)}/grid_metrics")


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the tuned model on the 20% validation side."""
    return spark.read.parquet(f"{ensure_run(spark, data_dir)}/holdout").select("n_train", "n_validation", "auc")


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and mixing parameter of the grid point the cross-validation picked."""
    run_dir = ensure_run(spark, data_dir)
    reg, enet = model.chosen_params(PipelineModel.load(f"{run_dir}/model"))
    return spark.read.parquet(f"{run_dir}/holdout").select(
        F.lit(reg).alias("reg_param"), F.lit(enet).alias("elastic_net_param"))


def model_coefficients_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's coefficients by input name, with odds ratios.

    Coefficients are on the inputs' own scale and describe the log odds of the
    rarer outcome (class 1); an input the selector dropped is not listed.
    """
    fitted = PipelineModel.load(f"{ensure_run(spark, data_dir)}/model")
    rows = [(name, value, None if name == "intercept" else math.exp(value))
            for name, value in model.coefficients_by_input(fitted)]
    return spark.createDataFrame(rows, "feature string, coefficient double, odds_ratio double")
