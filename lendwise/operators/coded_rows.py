"""Rows coded as numbers once, so that every fold of a tuning reads them in its own way.

Folds differ in how they number the levels of a category and in the inputs they keep, not in the
rows.  Blocks of codes and measures are small, and NumPy reads them without a step for each row.
Counts of the levels are enough to learn a fold's numbers and inputs, so no fold reads the rows for
that either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.stat import Statistics
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are kept together, and rows that are worked on together.
ROWS_PER_BLOCK, ROWS_AT_ONCE = 100_000, 4096


def level_counts(cells: DataFrame, columns: Sequence[str], *by: str) -> dict[str, list]:
    """The levels of each column with their counts ``n``, for each value of ``by``."""
    levels = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns))
    counts = cells.select(F.explode(levels).alias("of"), "n", *by).groupBy("of.column", "of.level", *by).agg(F.sum("n").alias("n"))
    found = {c: [] for c in columns}
    for row in counts.collect():
        found[row["column"]].append(row)
    return found


class CountedIndexer(Estimator):
    """Learns what ``StringIndexer`` does (most frequent level first) from counted rows (``n``)."""

    def __init__(self, input_cols: Sequence[str], output_cols: Sequence[str]):
        super().__init__()
        self._inputs, self._outputs = list(input_cols), list(output_cols)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        found = level_counts(dataset, self._inputs)
        levels = [[r["level"] for r in sorted(found[c], key=lambda r: (-r["n"], r["level"].encode("utf-16-be")))] for c in self._inputs]
        # A stage for each column: one for all would fill up the shorter dictionaries with NULLs.
        return PipelineModel([StringIndexerModel.from_labels(own, inputCol=i, outputCol=o, handleInvalid="keep")
                              for own, i, o in zip(levels, self._inputs, self._outputs)])


class CountedSelector(Estimator):
    """Learns which columns ``UnivariateFeatureSelector`` keeps (smallest chi-square p-values, ties to
    the first) from counted rows (``n``).  ``levels`` names the column that holds a column's levels."""

    def __init__(self, columns: Sequence[str], levels: Sequence[str], label: str, top: int):
        super().__init__()
        self._columns, self._levels, self._label, self._top = list(columns), list(levels), label, top

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        found = level_counts(dataset, self._levels, self._label)

        def p_value(column: str) -> float:
            cells = {(r["level"], r[self._label]): float(r["n"]) for r in found[column]}
            levels, labels = (sorted({key[i] for key in cells}) for i in (0, 1))
            if len(levels) < 2 or len(labels) < 2:
                return 1.0
            return Statistics.chiSqTest(Matrices.dense(len(levels), len(labels), [cells.get((v, y), 0.0) for y in labels for v in levels])).pValue

        ranked = sorted(range(len(self._columns)), key=lambda i: p_value(self._levels[i]))
        return VectorAssembler(inputCols=[self._columns[i] for i in sorted(ranked[:self._top])], outputCol="selected")


def code_rows(rows: DataFrame, fold: str, levels: dict[str, Sequence[str]], measures: Sequence[str]) -> DataFrame:
    """Blocks of rows: ``codes`` has the fold and, for each column of ``levels``, the place of the row's
    level there; ``measures`` has doubles.  Both hold one column after the other."""
    kind, per_block = np.min_scalar_type(max(1000, *map(len, levels.values()))), ROWS_PER_BLOCK

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        codes = [pc.fill_null(table.column(fold), -1).to_numpy()]  # becomes the greatest code
        for name, known in levels.items():
            column = table.column(name)
            places = pc.index_in(column, value_set=pa.array(known, column.type))
            if places.null_count:
                raise ValueError(f"unknown level in {name}")
            codes.append(places.to_numpy())
        numbers = np.array([table.column(m).to_numpy() for m in measures], float)
        return pa.record_batch({"n": pa.array([table.num_rows], pa.int32()), "codes": [np.array(codes).astype(kind).tobytes()], "measures": [numbers.tobytes()]})

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= per_block:
                yield block(held)
                held = []
        if any(b.num_rows for b in held):
            yield block(held)

    columns = rows.select(F.col(fold).cast("int").alias(fold), *levels, *(F.col(m).cast("double").alias(m) for m in measures))
    return columns.mapInArrow(code, "n int, codes binary, measures binary")


def fold_reader(fold: int | None, held_out: bool, inputs: Sequence[tuple[int, np.ndarray | None]], n_levels: int) -> Callable:
    """Read the blocks of ``code_rows`` as features and labels: the rows of ``fold`` if ``held_out``, else
    those of all other folds.  Without a ``fold``, all rows are read, also those that belong to none.

    An input is the place of a coded column and the number of each of its codes, or the place of a
    measure and None.  The first coded column after the fold is the label.
    """
    at_once = ROWS_AT_ONCE

    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n, codes, measures in zip(*(batch.column(c) for c in ("n", "codes", "measures"))):
            n, codes = n.as_py(), codes.as_buffer()
            codes = np.frombuffer(codes, f"u{codes.size // (n * (1 + n_levels))}").reshape(-1, n)
            measures = np.frombuffer(measures.as_buffer()).reshape(-1, n)
            if fold is None:
                rows = np.arange(n)
            else:
                rows = np.flatnonzero(codes[0] == fold if held_out else (codes[0] != fold) & (codes[0] != np.iinfo(codes.dtype).max))
            for start in range(0, len(rows), at_once):
                part = rows[start:start + at_once]
                yield (np.array([measures[j][part] if numbers is None else numbers[codes[j][part]] for j, numbers in inputs]),
                       codes[1][part].astype(float))

    return read


def unpack_rows(blocks: DataFrame, read: Callable) -> DataFrame:
    """The blocks of ``code_rows`` as one row each again: ``label`` and ``features`` as ``read`` gives them."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in read(batch):
                ends = np.arange(len(y) + 1, dtype=np.int32) * np.int32(len(x))
                yield pa.record_batch({"label": y, "features": pa.ListArray.from_arrays(ends, x.T.ravel())})

    return blocks.mapInArrow(unpack, "label double, features array<double>")
