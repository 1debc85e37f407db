"""Exact search for the highest inner products, in three phases with one threshold for all.

A score is the sum of partial scores over slices of the dimensions.  First, every part of the
table lists the rows that lead one of the slices, with their whole scores.  The k-th best listed
score is a safe cutoff: k rows reach it, so no better answer lies below.  A row can only reach it
if one of its partial scores reaches an equal share of it.  So, second, the cutoff goes to all
parts of the table and only rows with such a partial score are collected.  Third, these few get
their whole scores, and the k best of those that reach the cutoff are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lendwise.llm.shipping import map_arrow
from lendwise.llm.vectors import ENTRIES, Best, integers, query_blocks, ranked, usable
from lendwise.workspace import fresh_path

#: Slices of the dimensions.  More slices mean lower shares of the cutoff, which more rows reach.
SLICES = 2
#: Queries scored at once against one batch of rows, and rows of which the leading one is listed.
TILE, STRETCH = 512, 64


def _partial_scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray, scale: int) -> Iterator[tuple]:
    """For each batch and tile of queries: the tile's start, the ids, and the slices' partial scores."""
    width = queries.shape[1]
    peak = np.abs(queries).max(initial=0)
    cuts = np.array_split(np.arange(width), SLICES)
    for batch in batches:
        rows = integers(batch.column("vector"), scale, width)
        exact = np.float32 if peak * np.abs(rows).max(initial=0) * width < 2**24 else np.float64
        rows, ids = rows.astype(exact), batch.column("id").to_numpy()
        for start in range(0, len(queries) if len(ids) else 0, TILE):
            tile = queries[start:start + TILE].astype(exact)
            yield start, ids, [tile[:, cut] @ rows[:, cut].T for cut in cuts]


def _leaders(partial: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of the highest partial score in each stretch of rows."""
    queries, rows = partial.shape
    whole = rows // STRETCH * STRETCH
    row = partial[:, :whole].reshape(queries, -1, STRETCH).argmax(axis=2) + np.arange(0, whole, STRETCH)
    if whole < rows:
        row = np.column_stack([row, partial[:, whole:].argmax(axis=1) + whole])
    return np.repeat(np.arange(queries), row.shape[1]), row.ravel()


def _score_lists(batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: int, length: int) -> Iterator[pa.RecordBatch]:
    names, queries, _ = shared.value
    best = Best(len(names), length)
    for start, ids, partials in _partial_scores(batches, queries, scale):
        for partial in partials:
            query, row = _leaders(partial)
            other = names[start + query] != ids[row]
            query, row = query[other], row[other]
            best.add(start + query, sum(p[query, row].astype(float) for p in partials), ids[row])
    yield best.entries(names)


def _sufficient(batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: int, k: int) -> Iterator[pa.RecordBatch]:
    names, queries, cutoffs = shared.value
    best = Best(len(names), k)
    for start, ids, partials in _partial_scores(batches, queries, scale):
        cutoff = np.maximum(cutoffs, best.cutoff)[start:start + TILE]
        share = (cutoff / SLICES)[:, None].astype(partials[0].dtype)
        query, row = np.nonzero(np.logical_or.reduce([partial >= share for partial in partials]))
        scores = sum(p[query, row].astype(float) for p in partials)
        reach = (scores >= cutoff[query]) & (names[start + query] != ids[row])
        best.add(start + query[reach], scores[reach], ids[row[reach]])
    yield best.entries(names)


def highest_products(rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, or all if there are fewer:
    ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Components count as floor(``scale`` * x).  Equal scores go to the smaller id.  A row never
    answers the query with its own id.  Rows take no part if their id or vector is NULL or the
    vector has a NULL or non-finite component; shorter vectors are filled up with zeros.  Exact
    repeats count once; of queries that share an id, the smallest vector asks.  Other columns are
    ignored.  Empty tables give no rows.
    """
    spark = rows.sparkSession
    searched = usable(rows, id_col, vector_col)
    length = min(k, 2 * k // max(searched.rdd.getNumPartitions(), 1) + 2)
    folder = fresh_path(spark, "highest_products")
    spark.createDataFrame([], f"{ENTRIES}, rank int").write.parquet(f"{folder}/block=-1")
    for number, block in enumerate(query_blocks(usable(queries, id_col, vector_col))):
        names, vectors = block.column("id").to_numpy(), integers(block.column("vector").combine_chunks(), scale)
        asked = spark.sparkContext.broadcast((names, vectors, None))
        listed = map_arrow(searched, lambda batches, s=asked: _score_lists(batches, s, scale, length), ENTRIES)
        safe = ranked(listed, k).where(f"rank = {k}").select("query", "score").toArrow()
        cutoffs = np.full(len(names), -np.inf)
        order = np.argsort(names)
        cutoffs[order[np.searchsorted(names, safe.column("query").to_numpy(), sorter=order)]] = safe.column("score").to_numpy()
        limited = spark.sparkContext.broadcast((names, vectors, cutoffs))
        found = map_arrow(searched, lambda batches, s=limited: _sufficient(batches, s, scale, k), ENTRIES)
        ranked(found, k).write.parquet(f"{folder}/block={number}")
    return spark.read.parquet(folder).selectExpr("query AS query_id", "rank", "id", "score")
