"""Jobs over the text tables of a data folder: each takes (spark, data_dir) and returns one row
per document with the operator's findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (bpe, cross_parsing, decontamination, licence_index, line_windows, order_minhash, ppm,
                          secret_scan, syncmers, threshold_search, toxicity)
from lendwise.llm.columns import bucket
from lendwise.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced copy of it, and compare it with that copy and
    with the next document."""
    return syncmers.compare_with_edits(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled ones outside a held-out fifth."""
    scored = toxicity.learn_and_score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", (bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents, or earlier parts of it, already had."""
    return line_windows.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), removed_col="n_removed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans as text."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != secret_scan.MODEL_KIND)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, _sha256(secret_scan.listed(base)).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_index.find_licences(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return order_minhash.near_duplicate_classes(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones outside a held-out quarter."""
    found = cross_parsing.learn_and_identify(_table(spark, data_dir, "documents"))
    return found.select("doc_id", (bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a word model and a byte-context model of the corpus
    without a held-out fifth."""
    scored = ppm.learn_and_score(_table(spark, data_dir, "documents"))
    return scored.select("doc_id", (bucket(F.col("doc_id"), 5) == 1).alias("held_out"), *scored.columns[1:])


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary (``tokenizer_file``, by default the one in
    the folder TOKENIZER_DIR names) and decode it again."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), bpe.read_definition(tokenizer_file))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand inside passages of the benchmark, and of which items."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    found = threshold_search.highest_products(vectors, vectors.where("vec_id % 20 = 0"))
    return found.withColumnRenamed("id", "vec_id")
