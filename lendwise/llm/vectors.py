"""Integer vectors in bounded blocks, and the best scores of every query, for operators that
compare a set of query vectors with a whole table."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are broadcast and scored together.
QUERIES_AT_ONCE = 32_768


def usable(rows: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """``id``, ``vector`` and ``others`` of the rows that have an id and only finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *others)


def query_blocks(queries: DataFrame) -> Iterator[pa.Table]:
    """The queries, one row for each id, in blocks of about QUERIES_AT_ONCE.

    Of rows that share an id, the smallest counts.
    """
    row = F.min(F.struct(*[c for c in queries.columns if c != "id"]))
    single = queries.groupBy("id").agg(row.alias("row")).select("id", "row.*")
    blocks = -(-queries.select("id").distinct().count() // QUERIES_AT_ONCE)
    for block in range(blocks):
        yield single.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()


def integers(vectors: pa.ListArray, scale: int, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector.

    Vectors are filled up with zeros, or cut, to ``width`` (by default the longest).  Components
    are held so small that sums of ``width`` products are exact in double precision.
    """
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    if width is None:
        width = int(lengths.max(initial=0))
    limit = isqrt(2**53 // max(width, 1))
    values = np.clip(np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)), -limit, limit)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[row[place < width], place[place < width]] = values[place < width]
    return matrix


class Best:
    """The ``k`` best entries of each query: highest scores first, equal ones by smaller id.
    An entry that comes again counts once."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def cutoff(self) -> np.ndarray:
        """The score that an entry must reach, for each query."""
        return self.scores[:, -1]

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in entries of the queries with these numbers."""
        reach = scores >= self.cutoff[query]
        query, scores, ids = query[reach], scores[reach], ids[reach]
        if not len(query):
            return
        k = self.scores.shape[1]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, k), query])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        query, scores, ids = query[order], scores[order], ids[order]
        again = np.zeros(len(query), bool)
        again[1:] = (query[1:] == query[:-1]) & (scores[1:] == scores[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] > -np.inf)
        query, scores, ids = query[~again], scores[~again], ids[~again]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < k
        self.scores[query[kept], place[kept]] = scores[kept]
        self.ids[query[kept], place[kept]] = ids[kept]

    def entries(self, names: np.ndarray) -> pa.RecordBatch:
        """All entries as rows of query, score and id; ``names`` are the ids of the queries."""
        query, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([
            pa.array(names[query]), pa.array(self.scores[query, place].astype(np.int64)), pa.array(self.ids[query, place])],
            ["query", "score", "id"])


ENTRIES = "query long, score long, id long"


def ranked(entries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks' entries for each query, with their ``rank`` from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (entries.repartition("query").distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
