"""Models on other questions and of other rows: which requests need manual review, which past
decisions contradict the general pattern, and which inputs the loan model can do without."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.functions.columns import utc_date
from lendwise.operators import described_model, encoding, model
from lendwise.operators.auc_comparison import compare_auc
from lendwise.operators.described_model import TableDescription
from lendwise.operators.learned_fill import LearnedFill
from lendwise.operators.logistic_grid import Penalty, fit_grid
from lendwise.operators.splitting import fold_of
from lendwise.operators.versions import latest_by_key
from lendwise.plans.branches import branch_list
from lendwise.sources.tables import read_table
from lendwise.spec import LABEL, MEASURES, MONEY_MEASURES, OUTCOMES, PRESET, TEXT_CATEGORIES, Preset

log = logging.getLogger(__name__)

#: Score requests as a table whose label says whether staff had to review the request.
REVIEWED_REQUESTS = TableDescription(
    id="loan_id", label="needs_review", categorical=("education", "self_employed", "property_area", "channel"),
    continuous=MONEY_MEASURES, fill=PRESET.income_fill)


def reviewed_requests(requests: DataFrame, outcomes: DataFrame, branches: DataFrame) -> DataFrame:
    """The latest version of every request with its branch's ``channel`` and ``needs_review``: whether
    its current decision came from manual review, NULL while undecided."""
    current = latest_by_key(outcomes, "loan_id", "decided_at").select(
        "loan_id", (F.col("decision_source") == "manual_review").alias("needs_review"))
    latest = latest_by_key(requests, "loan_id", "received_at")
    return latest.join(branches.select("branch_id", "channel"), "branch_id", "left").join(current, "loan_id", "left")


def review_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each score request needs manual review, so that staff can be planned."""
    rows = reviewed_requests(read_table(spark, data_dir, "score_requests"), read_table(spark, data_dir, "loan_outcomes"),
                             branch_list(spark, data_dir))
    fitted = described_model.fit(rows, REVIEWED_REQUESTS)
    return described_model.probabilities(fitted, rows, REVIEWED_REQUESTS, F.col("needs_review")).select(
        F.col("id").alias("loan_id"), "needs_review", F.col("probability").alias("probability_review"))


def learned_cleaning(preset: Preset = PRESET, report_path: str | None = None) -> LearnedFill:
    """The loan model's cleaning stage with fill values learned where it is fitted; a column without
    any value gets the preset's."""
    def statement(learned):
        return model.cleaning_statement(replace(
            preset, text_fill={c: learned.get(c, v) for c, v in preset.text_fill.items()},
            income_fill={c: learned.get(c, v) for c, v in preset.income_fill.items()},
            credit_history_fill=learned.get("credit_history", preset.credit_history_fill),
            term_fill=learned.get("loan_amount_term", preset.term_fill)))

    return LearnedFill(TEXT_CATEGORIES, ["credit_history"], MEASURES, statement, report_path)


def audit_history(labelled: DataFrame, run_dir: str, preset: Preset = PRESET, reg_param: float = 0.01,
                  elastic_net_param: float = 0.1, concurrent_folds: int = 2) -> DataFrame:
    """Grade every loan with a model fitted on the other folds.

    Writes under ``run_dir``, for each fold: ``model/<fold>`` (the pipeline with its fill values),
    ``fill_values/fold=<fold>`` and ``graded/fold=<fold>``.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(LABEL).isin(*OUTCOMES)).withColumn(
        "fold", fold_of(F.col("loan_id"), preset.fold_seed, preset.num_folds)).persist(StorageLevel.MEMORY_AND_DISK)

    def grade(fold: int) -> None:
        others = rows.where(F.col("fold") != fold)
        labels = encoding.label_order(others)
        stages = [learned_cleaning(preset, f"{run_dir}/fill_values/fold={fold}"), *model.feature_stages(labels, preset)[1:],
                  model.classifier(preset, reg_param, elastic_net_param), model.decoder(labels)]
        fitted = Pipeline(stages=stages).fit(others)
        fitted.save(f"{run_dir}/model/{fold}")
        own = rows.where(F.col("fold") == fold).withColumn("actual", F.col(LABEL))
        model.score(fitted, own, ["loan_id", "actual"]).select("loan_id", F.col("actual").alias(LABEL), "probability_y").write.parquet(
            f"{run_dir}/graded/fold={fold}")
        log.info("history audit: fold %d graded", fold)

    try:
        with ThreadPoolExecutor(max_workers=concurrent_folds) as pool:
            list(pool.map(grade, range(preset.num_folds)))
    finally:
        rows.unpersist()
    graded = spark.read.parquet(f"{run_dir}/graded")
    given = F.when(F.col(LABEL) == "Y", F.col("probability_y")).otherwise(1 - F.col("probability_y"))
    return graded.select("loan_id", F.col("fold").cast("int").alias("fold"), LABEL, "probability_y", (-F.log(given)).alias("surprise"))


def history_audit_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """How much each past decision surprises a model that never saw it; the greatest surprises are
    worth a second look."""
    latest = latest_by_key(read_table(spark, data_dir, "loan_applications").drop("remarks"), "loan_id", "received_at")
    return audit_history(latest, run_dir or workspace.fresh_path(spark, "history_audit_job"))


#: The column behind each of the model's ten inputs.
INPUT_COLUMNS = dict(zip([*TEXT_CATEGORIES, "credit_history", "loan_amount_term", "applicant_income", "coapplicant_income"],
                         [*model.CANDIDATE_COLUMNS, *model.INCOME_INPUTS]))


def input_necessity(train: DataFrame, later: DataFrame, reg_param: float = 0.01, elastic_net_param: float = 0.1) -> list[dict]:
    """Refit the model without each of its inputs in turn and compare how the models rank ``later`` loans.

    All models are fitted in the same passes over the encoded loans of ``train``.
    """
    labels = encoding.label_order(train)
    encoder = Pipeline(stages=model.encoding_stages(labels)).fit(train)
    inputs = list(INPUT_COLUMNS.values())
    features = F.array(*(F.col(c).cast("double") for c in inputs)).alias("features")
    encoded = encoder.transform(train).select(F.col("label").cast("double").alias("label"), features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        left_out = [(), *((j,) for j in range(len(inputs)))]
        fitted = fit_grid(encoded, [Penalty(reg_param, elastic_net_param, places) for places in left_out], max_passes=300)
    finally:
        encoded.unpersist()
    graded = encoder.transform(later).select("loan_id", (F.col(LABEL) == "Y").alias("positive"), *inputs)
    sign = 1 if labels[1] == "Y" else -1
    scores = {f"score {name}": sum((F.lit(sign * float(w)) * F.col(c) for w, c in zip(weights, inputs)), F.lit(sign * float(intercept)))
              for name, (intercept, *weights) in zip(["full", *INPUT_COLUMNS], fitted)}
    graded = graded.select("loan_id", "positive", *(score.alias(name) for name, score in scores.items()))
    return compare_auc(graded, "loan_id", "positive", "score full", [f"score {name}" for name in INPUT_COLUMNS])


def input_necessity_job(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """How much worse the model ranks loans received from ``cutoff`` (UTC) on when it has to do without
    one of its inputs, gender and marital status among them."""
    latest = latest_by_key(read_table(spark, data_dir, "loan_applications").drop("remarks"), "loan_id", "received_at").where(F.col(LABEL).isin(*OUTCOMES))
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    early = utc_date(F.col("received_at"), spark) < F.lit(cutoff)
    try:
        found = input_necessity(latest.where(early), latest.where(~early))
    finally:
        latest.unpersist()
    rows = [(r["score"].removeprefix("score "), r["n"], r["auc"], r["auc_other"], r["difference"], r["standard_error"], r["p_value"]) for r in found]
    return spark.createDataFrame(rows, "input string, n_eval bigint, auc_full double, auc_without double, auc_loss double, standard_error double, p_value double")
