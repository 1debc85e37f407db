"""Scoring with a saved loan model: batch scoring, keyed upserts, model round trip,
monitoring against late decisions, and CSV round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.functions.columns import utc_date
from lendwise.operators import model
from lendwise.operators.merge import merge_latest, read_merged
from lendwise.operators.ranking import roc_auc
from lendwise.plans.modelling import ensure_run, fit_again, latest_requests, training_rows
from lendwise.plans.outcomes import current_decisions
from lendwise.sources.csv_io import read_csv, write_csv
from lendwise.sources.tables import read_table
from lendwise.spec import APPLICATION_FIELDS, LOAN_APPLICATIONS_SCHEMA, OUTCOMES, PRESET
from lendwise.workspace import materialize


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the modelling job saved the model for these tables (trained on first use)."""
    return f"{ensure_run(spark, data_dir)}/model"


def batch_score_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    out_path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Load a saved model and score the latest version of every pending loan.

    Writes the predictions as a table keyed by loan_id, in a new folder unless ``out_path`` names
    one, and returns them.  ``keep`` adds columns of the scored rows.
    """
    fitted = PipelineModel.load(model_path or saved_model_path(spark, data_dir))
    out_path = out_path or workspace.fresh_path(spark, "batch_score_job")
    scored = model.score(fitted, latest_requests(spark, data_dir, keep), ["loan_id", "received_at", *keep])
    scored.select("loan_id", "loan_status", "probability_y", "received_at", *keep).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def model_roundtrip_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score raw pending rows with a model before and after a save and reload.

    The first model is fitted here and never saved before it scores; ``model_path``
    takes a saved one instead.  Both probabilities are computed in one pass: the
    reloaded model scores the rows that already carry the first one's probability.
    """
    in_memory = PipelineModel.load(model_path) if model_path else fit_again(spark, data_dir)
    copy_path = workspace.fresh_path(spark, "model_roundtrip")
    in_memory.write().save(copy_path)
    reloaded = PipelineModel.load(copy_path)
    rows = read_table(spark, data_dir, "score_requests").distinct()
    before = model.score(in_memory, rows, rows.columns).withColumnRenamed(
        "probability_y", "probability_before").drop("loan_status")
    after = model.score(reloaded, before, ["loan_id", "received_at", "probability_before"])
    return after.select("loan_id", "received_at", "probability_before",
                        F.col("probability_y").alias("probability_after"))


def upsert_predictions(spark: SparkSession, data_dir: str, table_path: str | None = None,
                       batch_unit: str = "month", model_path: str | None = None) -> DataFrame:
    """Score pending applications batch by batch and merge each batch into a
    prediction table keyed by loan_id; a later ``received_at`` wins.

    Batches are the rows received in one UTC ``day`` or ``month``; the final
    table does not depend on batch size or order, and replaying a batch
    changes nothing.
    """
    fitted = PipelineModel.load(model_path or saved_model_path(spark, data_dir))
    table_path = table_path or workspace.fresh_path(spark, "upsert_predictions")
    requests = read_table(spark, data_dir, "score_requests").select("loan_id", "received_at", *APPLICATION_FIELDS)
    day = utc_date(F.col("received_at"), spark)
    unit = F.trunc(day, "month") if batch_unit == "month" else day
    tagged = requests.withColumn("_batch", unit).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for (batch,) in tagged.select("_batch").distinct().orderBy("_batch").collect():
            rows = tagged.where(F.col("_batch") == F.lit(batch)).drop("_batch")
            merge_latest(spark, table_path, model.score(fitted, rows, ["loan_id", "received_at"]), "loan_id", "received_at")
    finally:
        tagged.unpersist()
    return read_merged(spark, table_path).select("loan_id", "received_at", "loan_status", "probability_y")


def _predictions_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = batch_score_job(spark, data_dir).select("loan_id", F.col("loan_status").alias("predicted"),
                                                          "probability_y")
    decided = current_decisions(read_table(spark, data_dir, "loan_outcomes")).select(
        "loan_id", F.col("loan_status").alias("actual"))
    return predictions.join(decided, "loan_id")


def scored_outcome_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the deployed model's probability of approval against later decisions."""
    joined = _predictions_with_outcomes(spark, data_dir).where(F.col("actual").isin(*OUTCOMES))
    return roc_auc(joined, "probability_y", F.col("actual") == "Y")


def prediction_outcome_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual outcome counts for scored loans that have been decided."""
    joined = _predictions_with_outcomes(spark, data_dir)
    counts = joined.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.createDataFrame([(p, a) for p in OUTCOMES for a in OUTCOMES], "predicted string, actual string")
    return (spine.join(counts, ["predicted", "actual"], "left")
            .select("predicted", "actual", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def csv_roundtrip_applications(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Export labelled applications as headed CSV and read them back with the table's schema."""
    out_path = out_path or workspace.fresh_path(spark, "csv_roundtrip_applications")
    write_csv(read_table(spark, data_dir, "loan_applications"), out_path)
    return read_csv(spark, out_path, LOAN_APPLICATIONS_SCHEMA)


def calibration_by_decile(spark: SparkSession, data_dir: str, n_bins: int = 10,
                          accuracy: int = 10000) -> DataFrame:
    """Calibration of the deployed model: predicted against observed approval per score decile.

    Loans scored by the batch job that have a current decision are cut into
    ``n_bins`` bins at approximate quantiles of ``probability_y`` (rank error
    about 1/accuracy; ties stay in one bin).  Per bin: loans, mean predicted
    probability of approval and observed approval rate.
    """
    joined = _predictions_with_outcomes(spark, data_dir).where(F.col("actual").isin(*OUTCOMES))
    joined = materialize(joined.select("probability_y", "actual"))
    probs = [i / n_bins for i in range(1, n_bins)]
    # The n_bins - 1 cut points are a bounded summary; they come back as literals.
    cuts = joined.agg(F.percentile_approx("probability_y", probs, accuracy)).first()[0] or []
    edges = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    binned = joined.select(
        (F.size(F.filter(edges, lambda c: c < F.col("probability_y"))) + 1).alias("bin"),
        "probability_y", "actual")
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("probability_y").alias("mean_probability_y"),
        F.avg((F.col("actual") == "Y").cast("double")).alias("approval_rate")).withColumn(
        "bin", F.col("bin").cast("int"))


def _raw_column(model_input: str) -> str:
    """The application field that a model input is made from."""
    if model_input == "term_bucket":
        return "loan_amount_term"
    return model_input.removesuffix("_idx").removeprefix(PRESET.power_prefix)


def explain_refusals(fitted: PipelineModel, rows: DataFrame, train: DataFrame, key: str = "loan_id") -> DataFrame:
    """How strongly each model input speaks for refusal, for every row that is predicted N.

    A contribution is the input's weight times its distance from its mean over ``train``, in
    log-odds of N; ``baseline`` is the log-odds with every input at its mean.  One row per
    refused row and input, ranked by falling contribution and then by name.
    """
    refusal = model.positive_index(fitted, "N")
    sign = 1.0 if refusal == 1 else -1.0
    (_, intercept), *weights = model.coefficients_by_input(fitted)
    column = dict(zip([*model.CANDIDATE_NAMES, *model.INCOME_INPUTS], [*model.CANDIDATE_COLUMNS, *model.INCOME_INPUTS]))
    means = fitted.transform(train).agg(*[F.avg(column[name]).alias(name) for name, _ in weights]).first()
    baseline = sign * (intercept + sum(weight * means[name] for name, weight in weights))
    parts = [F.struct((F.lit(-sign * weight) * (F.col(column[name]) - F.lit(means[name]))).alias("against"),
                      F.lit(_raw_column(name)).alias("input")) for name, weight in weights]
    refused = fitted.transform(rows).where(F.col("predicted_status") == "N")
    return refused.select(key, vector_to_array("probability")[refusal].alias("probability_n"),
                          F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part")).select(
        key, "part.input", (F.col("place") + 1).alias("rank"), (-F.col("part.against")).alias("contribution"),
        F.lit(baseline).alias("baseline"), "probability_n")


def decline_reasons(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Why the deployed model refuses a pending loan, as notices to refused applicants need it."""
    fitted = PipelineModel.load(model_path or saved_model_path(spark, data_dir))
    return explain_refusals(fitted, latest_requests(spark, data_dir), training_rows(spark, data_dir))
