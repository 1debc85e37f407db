"""Read the loan tables with their declared schemas, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendwise.spec import SCHEMAS
from lendwise.workspace import path_kind

#: Files that a stream takes into one batch, so a stop repeats little of a long backlog.
FILES_PER_BATCH = 256


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with an explicit schema (never inferred)."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read a table folder as a stream of arriving files.

    ``data_dir`` may hold ``<name>.parquet`` as a single file, or a folder of
    that name into which new part files land; both are picked up in arrival
    (file modification) order, at most ``max_files_per_trigger`` files in a batch.
    """
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
