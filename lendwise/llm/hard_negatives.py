"""Hard negatives for contrastive training, from exact scores by table look-up.

For every eight dimensions of an anchor, a table holds the sums of all 256 subsets of its eight
components.  The rows' components are packed by bit: one byte tells which of eight dimensions have
that bit.  So one look-up adds eight products, and the bits' sums, each shifted by its place, add
up to the exact inner product.  Tables hold many anchors side by side, so a look-up copies one run
of memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.shipping import map_arrow
from lendwise.llm.vectors import ENTRIES, Best, integers, query_blocks, ranked, usable
from lendwise.workspace import fresh_path

#: Anchors side by side in one table.
TILE = 512


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and each of their 256 subsets: the sum of each anchor's components."""
    count, width = anchors.shape
    groups = -(-width // 8)
    padded = np.zeros((count, groups * 8), anchors.dtype)
    padded[:, :width] = anchors
    components = padded.T.reshape(groups, 8, count)
    sums = np.zeros((groups, 256, count), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + components[:, i:i + 1]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' components by bit, eight dimensions to a byte; the last plane is the sign's."""
    bits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of rows (down) and anchors (across)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for place in range(len(planes) - 1, -1, -1):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[place, :, group], axis=0, out=looked_up, mode="clip")
            total += looked_up
        if place == len(planes) - 1:
            np.negative(total, out=total)
    return total


def _tiles(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of the rows with a tile of anchors at a time, and where the tile starts."""
    peak = np.abs(anchors).sum(axis=1).max(initial=0) * 2 * max(np.abs(rows).max(initial=0), 1)
    exact = np.int32 if peak < 2**30 else np.int64
    planes = bit_planes(rows.astype(np.int64))
    for start in range(0, len(anchors), TILE):
        yield start, scores(subset_sums(anchors[start:start + TILE].astype(exact)), planes)


def _bound(limits: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Limits, infinite ones too, in the type of the scores they are compared with."""
    info = np.iinfo(scored.dtype)
    return np.clip(limits, info.min // 2, info.max // 2).astype(scored.dtype)


def _codes(labels: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each label among the sorted ``known`` ones, -1 for others."""
    place = np.minimum(np.searchsorted(known, labels), len(known) - 1)
    return np.where(known[place] == labels, place, -1)


def _positives(batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: int, k: int) -> Iterator[pa.RecordBatch]:
    names, anchors, labels = shared.value
    known, code = np.unique(labels, return_inverse=True)
    best = Best(len(names), k)
    for batch in batches:
        rows, ids = integers(batch.column("vector"), scale, anchors.shape[1]), batch.column("id").to_numpy()
        row_code = _codes(batch.column("label").to_numpy(zero_copy_only=False), known)
        for label in np.unique(row_code[row_code >= 0]):
            asking, here = np.nonzero(code == label)[0], row_code == label
            for start, found in _tiles(anchors[asking], rows[here]):
                row, anchor = np.nonzero(found >= _bound(best.cutoff[asking[start:start + TILE]], found))
                score, row_id, anchor = found[row, anchor].astype(float), ids[here][row], asking[start + anchor]
                other = names[anchor] != row_id
                best.add(anchor[other], score[other], row_id[other])
    yield best.entries(names)


def _negatives(batches: Iterator[pa.RecordBatch], shared: Broadcast, scale: int, k: int) -> Iterator[pa.RecordBatch]:
    names, anchors, labels, lowest, highest = shared.value
    known, code = np.unique(labels, return_inverse=True)
    queries, positives = lowest.shape
    best = Best(queries * positives, k)
    for batch in batches:
        rows, ids = integers(batch.column("vector"), scale, anchors.shape[1]), batch.column("id").to_numpy()
        row_code = _codes(batch.column("label").to_numpy(zero_copy_only=False), known)
        for start, found in _tiles(anchors, rows):
            tile = slice(start, start + TILE)
            low = np.maximum(lowest, best.cutoff.reshape(queries, positives))[tile]
            row, anchor = np.nonzero((found >= _bound(low.min(axis=1), found)) & (found <= _bound(highest[tile].max(axis=1), found))
                                     & (row_code[:, None] != code[tile]))
            score = found[row, anchor].astype(float)
            for i in range(positives):
                fits = (score >= low[anchor, i]) & (score <= highest[tile][anchor, i])
                best.add((start + anchor[fits]) * positives + i, score[fits], ids[row[fits]])
    yield best.entries(np.arange(queries * positives))


def hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For every anchor and each of its ``n_positives`` best rows of the same label, the
    ``n_negatives`` best rows of other labels whose score is ``least`` to ``most`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Scores are inner products of floor(``scale`` * x); equal ones go to the smaller id.  Rows take
    no part if their id, label or vector is NULL or the vector has a NULL or non-finite component;
    shorter vectors are filled up with zeros.  Exact repeats count once; of anchors that share an
    id, the smallest vector counts.  A positive without a fitting negative gives no row, and so do
    empty tables.  Other columns are ignored.
    """
    spark = rows.sparkSession
    labelled = usable(rows, id_col, vector_col, F.col(label_col).alias("label")).where("label IS NOT NULL")
    asking = usable(anchors, id_col, vector_col, F.col(label_col).alias("label")).where("label IS NOT NULL")
    folder = fresh_path(spark, "hard_negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/block=-1")
    for number, block in enumerate(query_blocks(asking)):
        names, vectors = block.column("id").to_numpy(), integers(block.column("vector").combine_chunks(), scale)
        labels = block.column("label").to_numpy()
        shared = spark.sparkContext.broadcast((names, vectors, labels))
        near = map_arrow(labelled, lambda batches, s=shared: _positives(batches, s, scale, n_positives), ENTRIES)
        positives = ranked(near, n_positives).toArrow()
        order = np.argsort(names)
        anchor = order[np.searchsorted(names, positives.column("query").to_numpy(), sorter=order)]
        place = anchor, positives.column("rank").to_numpy() - 1
        positive_id, score = np.zeros((2, len(names), n_positives), np.int64)
        lowest, highest = np.full((2, len(names), n_positives), np.inf)
        positive_id[place], score[place] = positives.column("id").to_numpy(), positives.column("score").to_numpy()
        lowest[place], highest[place] = -(-least * score[place] // 100), most * score[place] // 100
        highest[np.isinf(lowest)] = -np.inf
        limited = spark.sparkContext.broadcast((names, vectors, labels, lowest, highest))
        found = map_arrow(labelled, lambda batches, s=limited: _negatives(batches, s, scale, n_negatives), ENTRIES)
        pairs = spark.createDataFrame(pa.table({
            "query": anchor * n_positives + place[1], "anchor_id": names[anchor], "positive_id": positive_id[place],
            "positive_score": score[place]}))
        (ranked(found, n_negatives).join(F.broadcast(pairs), "query")
         .selectExpr("anchor_id", "positive_id", "rank", "id AS negative_id", "positive_score", "score AS negative_score")
         .write.parquet(f"{folder}/block={number}"))
    return spark.read.parquet(folder).drop("block")
