"""Read CSV deliveries whose files may hold damaged records.

Every line is one record, so a quote that never closes damages its own record and no other.
Files are read as lines, in parts of any size, and each line is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A field: quoted, with doubled quotes inside, or plain.
_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^",][^,]*|)'
_INTEGER = r"^[+-]?[0-9]+$"


def _unquoted(field: Column) -> Column:
    """The text of a field; an empty one is NULL, an empty quoted one the empty text."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.greatest(F.length(field) - 2, F.lit(0))), '""', '"')
    return F.when(field == "", F.lit(None)).when(F.startswith(field, F.lit('"')), inner).otherwise(field)


def read_deliveries(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every record of the files in ``folder``, good or damaged.

    ``delivery`` is the name of the file or folder directly in ``folder`` that holds the record.
    ``reason`` is NULL for good records, else the first that applies: ``open_quote``,
    ``too_few_fields``, ``too_many_fields`` or ``bad_number``.  A damaged record has only its first
    field, which is always taken as it stands, and the whole line in ``record``.  Header lines are
    left out, and so are empty lines.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    names = schema.fieldNames()
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    delivery = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), rf".*/\Q{base}\E/([^/]+)", 1)
    read = lines.select(F.regexp_replace(delivery, r"\.csv$", "").alias("delivery"), F.col("value").alias("line")).where(
        (F.col("line") != ",".join(names)) & (F.col("line") != ""))
    fields = read.withColumn("fields", F.regexp_extract_all("line", F.lit(_FIELD), F.lit(1)))
    values = {f.name: _unquoted(F.get("fields", F.lit(i))) for i, f in enumerate(schema.fields)}
    whole = [c for c in names if isinstance(schema[c].dataType, (T.IntegerType, T.LongType))]
    typed = {c: v.try_cast(schema[c].dataType) if c in whole else v for c, v in values.items()}
    bad = F.lit(False)
    for c in whole:
        bad = bad | (values[c].isNotNull() & (~values[c].rlike(_INTEGER) | typed[c].isNull()))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    # Text beside a quoted part belongs to no field, so the fields don't make up the line.
    misplaced = F.length(F.array_join("fields", ",")) != F.length("line")
    judged = fields.withColumn("reason", F.when((quotes % 2 == 1) | misplaced, "open_quote").when(F.size("fields") < len(names), "too_few_fields")
                               .when(F.size("fields") > len(names), "too_many_fields").when(F.coalesce(bad, F.lit(False)), "bad_number"))
    good = F.col("reason").isNull()
    first = F.coalesce(F.when(good, typed[names[0]]), F.regexp_replace(F.substring_index("line", ",", 1), '"', ""))
    return judged.select("delivery", first.alias(names[0]), *(F.when(good, typed[c]).alias(c) for c in names[1:]),
                         "reason", F.when(~good, F.col("line")).alias("record"))


def take_in(spark: SparkSession, folder: str, out_dir: str, schema: T.StructType) -> DataFrame:
    """Sort a folder of deliveries into tables under ``out_dir``: ``good``, ``quarantine`` (delivery,
    first field, reason and line) and ``report`` (records read, kept and set aside for each delivery).

    Returns all records as ``read_deliveries`` does.
    """
    read_deliveries(spark, folder, schema).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    records.where("reason IS NULL").drop("reason", "record").write.parquet(f"{out_dir}/good")
    records.where("reason IS NOT NULL").select("delivery", schema.fieldNames()[0], "reason", "record").write.parquet(f"{out_dir}/quarantine")
    kept = F.count_if(F.col("reason").isNull())
    records.groupBy("delivery").agg(F.count(F.lit(1)).alias("n_read"), kept.alias("n_kept"), (F.count(F.lit(1)) - kept).alias("n_set_aside")).write.parquet(
        f"{out_dir}/report")
    return records
