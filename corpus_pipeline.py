"""Turn raw documents into encoded training data, stage by stage.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept.
``run`` writes the result of each stage as a Parquet table and reads it back, so a lost
executor never reaches beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import bpe, cross_parsing, decontamination, line_windows, order_minhash
from lendwise.llm.columns import unused
from lendwise.sources.tables import table_path
from lendwise.workspace import fresh_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: NULL texts and texts without letters.

    Rows are told apart by id and text, so a document stays if another one with its id goes.
    """
    row = unused(docs, "row")
    mark = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    marked = docs.withColumn(row, F.concat_ws("|", mark, F.col("doc_id").cast("string")))
    found = cross_parsing.identify(marked, cross_parsing.reference_texts(docs), id_col=row)
    gone = found.where(F.col("lang_pred") == cross_parsing.UNKNOWN).select(row).distinct()
    return marked.join(gone, row, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that earlier documents had; documents with nothing else left go."""
    removed = unused(docs, "n_removed")
    kept = line_windows.without_repeats(docs, removed_col=removed)
    return kept.where(rf"`{removed}` = 0 OR text RLIKE '\\S'").select(*docs.columns)


def one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return order_minhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_definition(), with_ids=True)


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each_near_duplicate),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus_{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
