"""Tuning and fitting read their rows twice however many passes they take, and learn from counts what Spark's own
stages learn from rows."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from lendwise.operators import encoding, model
from lendwise.operators.coded_rows import CountedIndexer, CountedSelector, code_rows, fold_reader, unpack_rows
from lendwise.plans import modelling
from lendwise.sources.tables import read_table
from lendwise.spec import LABEL, OUTCOMES, TEXT_CATEGORIES, Preset


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return read_table(spark, small_dir, "loan_applications").where(F.col(LABEL).isin(*OUTCOMES)).persist()


def test_tuning_reads_the_rows_twice(spark, labelled):
    preset = Preset(reg_params=(0.01,), elastic_net_params=(0.1,), num_folds=3)
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    train = modelling.with_split(labelled, preset).where(F.col("split") == "train").withColumn("gender", F.udf(seen, "string").asNondeterministic()("gender"))
    model.tune(train, "fold", encoding.label_order(labelled), preset)
    assert read.value <= 2 * labelled.count()


def test_counts_teach_the_same_stages_as_rows(labelled):
    labels = encoding.label_order(labelled)
    fitted = Pipeline(stages=model.feature_stages(labels)).fit(labelled)
    texts = [f"{model.FILLED}{c}" for c in TEXT_CATEGORIES]
    levels = [*texts, *model.CANDIDATE_COLUMNS[len(texts):]]
    cells = fitted.transform(labelled).groupBy(LABEL, *levels).agg(F.count(F.lit(1)).alias("n"))
    for top in (1, 3, 7):
        rows = fitted.transform(labelled).drop("selected")
        selector = model.feature_stages(labels, Preset(selector_top_k=top))[5].fit(rows)
        indexer, selected = Pipeline(stages=[CountedIndexer(texts, [f"{c}_new" for c in texts]),
                                             CountedSelector(model.CANDIDATE_COLUMNS, levels, LABEL, top)]).fit(cells).stages
        assert selected.getInputCols() == [model.CANDIDATE_COLUMNS[i] for i in sorted(selector.selectedFeatures)]
        assert [list(s.labels) for s in indexer.stages] == [list(a) for a in fitted.stages[1].labelsArray]


def test_fitting_reads_the_rows_twice(spark, labelled):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    train = labelled.withColumn("gender", F.udf(seen, "string").asNondeterministic()("gender"))
    model.fit_pipeline(train, encoding.label_order(labelled), 0.01, 0.1)
    assert read.value <= 2 * labelled.count()


def test_fit_from_codes_equals_a_fit_of_all_stages_on_rows(labelled):
    labels = encoding.label_order(labelled)
    stages = [*model.feature_stages(labels), model.classifier(reg_param=0.01, elastic_net_param=0.1), model.decoder(labels)]
    expected = model.coefficients_by_input(Pipeline(stages=stages).fit(labelled))
    found = model.coefficients_by_input(model.fit_pipeline(labelled, labels, 0.01, 0.1))
    assert [name for name, _ in found] == [name for name, _ in expected]
    assert [value for _, value in found] == pytest.approx([value for _, value in expected], abs=1e-9)


def test_rows_without_a_fold_are_fitted_but_not_tuned_on(spark):
    rows = spark.createDataFrame([(0, "Y", 1.0), (1, "N", 2.0), (None, "N", 3.0)], "fold int, label string, size double").coalesce(1)
    blocks = code_rows(rows, "fold", {"label": ["Y", "N"]}, ["size"])
    sizes = {(fold, held_out): [r["features"][0] for r in unpack_rows(blocks, fold_reader(fold, held_out, [(0, None)], 1)).collect()]
             for fold, held_out in ((None, False), (0, False), (0, True))}
    assert sizes == {(None, False): [1.0, 2.0, 3.0], (0, False): [2.0], (0, True): [1.0]}


def test_counts_are_kept_in_no_more_parts_than_cores(spark, labelled):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        with model.coded(labelled, encoding.label_order(labelled)) as rows:
            assert rows.cells.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
            assert rows.cells.groupBy().sum("n").first()[0] == labelled.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
