"""Category and label dictionaries, learned from data, as tables.

A dictionary numbers the levels of a feature from 0 by falling frequency, ties
by code point, the order Spark's ``StringIndexer`` uses with
``stringOrderType="frequencyDesc"``; a level outside it (or NULL) encodes as
the level count.  The label dictionary makes the rarer outcome class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import bounded_broadcast
from lendwise.spec import LABEL, OUTCOMES


def category_dictionary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, level, n, idx)`` for each non-NULL level of each feature.

    Meant for categorical columns: the levels of one feature are numbered in
    one task (and an indexer brings them to the driver), so screen id-like
    columns out first, for example with ``profile.approx_distinct_levels``.
    """
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features]
    counts = (df.select(F.explode(F.array(*structs)).alias("_f")).select("_f.*")
              .where(F.col("level").isNotNull())
              .groupBy("feature", "level").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    order = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("level").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def label_dictionary(df: DataFrame, label: str = LABEL, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """``(label, n, idx)``: idx 0 for the more frequent outcome, ties to the first listed."""
    counts = df.where(F.col(label).isin(*outcomes)).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    spine = df.sparkSession.createDataFrame([(o, i) for i, o in enumerate(outcomes)], f"{label} string, _pos int")
    out = spine.join(counts, label, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    order = Window.orderBy(F.col("n").desc(), F.col("_pos").asc())
    return out.select(label, "n", (F.row_number().over(order) - 1).cast("int").alias("idx"))


def label_order(df: DataFrame, label: str = LABEL, outcomes: Sequence[str] = OUTCOMES) -> list[str]:
    """The outcomes in class order (class 0 first), from one small aggregation."""
    rows = label_dictionary(df, label, outcomes).orderBy("idx").collect()
    return [r[label] for r in rows]


#: Levels whose counts are broadcast to the rows; the counts of more levels are shuffled to them.
MAX_BROADCAST_LEVELS = 100_000


def outcome_codes(known: DataFrame, others: DataFrame, level: str, outcome: str, fold: str, prior: float = 20.0) -> DataFrame:
    """Turn a column of any number of levels into one number: the share of true outcomes among rows of
    the same level, drawn towards the overall share by ``prior`` rows.

    A row of ``known`` is compared with the rows of the other folds only, so its own outcome never
    enters its code; rows of ``others``, which have no outcome, are compared with all.  Returns the
    columns of ``others``, ``fold`` (NULL for those), ``n_level`` (rows compared with) and ``code``
    (NULL if there are no rows to compare with at all).  NULL is a level of its own.
    """
    ones = F.col(outcome).cast("long")
    cells = known.groupBy(level, fold).agg(F.count(F.lit(1)).alias("n"), F.sum(ones).alias("y"))
    # The counts of each level over all folds, and over all but one; fold -1 stands for all.
    per_level = cells.groupBy(level).agg(F.sum("n").alias("n"), F.sum("y").alias("y"),
                                         F.collect_list(F.struct(F.col(fold).alias("fold"), "n", "y")).alias("folds"))
    without = F.transform("folds", lambda c: F.struct(c["fold"].alias("fold"), (F.col("n") - c["n"]).alias("n"), (F.col("y") - c["y"]).alias("y")))
    counts = per_level.select(F.col(level).alias("_level"), F.explode(F.concat(
        F.array(F.struct(F.lit(-1).alias("fold"), F.col("n").alias("n"), F.col("y").alias("y"))), without)).alias("c")).select("_level", "c.*")
    by_fold = {r[0]: (r[1], r[2]) for r in cells.groupBy(fold).agg(F.sum("n"), F.sum("y")).collect()}
    total, true = (sum(v[i] for v in by_fold.values()) for i in (0, 1))
    shares = {f: (true - y) / (total - n) for f, (n, y) in by_fold.items() if total > n} | ({-1: true / total} if total else {})
    overall = F.lit(None).cast("double")
    for number, share in shares.items():
        overall = F.when(F.col("_fold") == number, F.lit(share)).otherwise(overall)
    columns = others.columns
    rows = known.select(*columns, F.col(fold).cast("int").alias("_fold")).unionByName(others.withColumn("_fold", F.lit(-1)))
    few = bounded_broadcast(counts, MAX_BROADCAST_LEVELS)
    joined = rows.join(few, rows[level].eqNullSafe(few["_level"]) & (rows["_fold"] == few["fold"]), "left")
    n, y = (F.coalesce(F.col(c), F.lit(0)) for c in ("n", "y"))
    return joined.select(*(rows[c] for c in columns), F.when(F.col("_fold") >= 0, F.col("_fold")).alias("fold"),
                         n.alias("n_level"), ((y + prior * overall) / (n + prior)).alias("code"))
