"""Fill values as a part of the model: learned from the rows a model is fitted on, saved with it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from lendwise.operators.statistics import fill_values


class LearnedFill(Estimator):
    """Learns the most frequent value of each text column and of ``mode_cols``, and the median of
    ``median_cols``.

    ``statement`` turns the values found, by column, into the SQL of the fill; a column without
    values is missing there.  The fitted stage is that SQL, so a saved pipeline fills new rows as it
    filled its training rows.  ``report_path`` also keeps the values as a table.
    """

    def __init__(self, text_cols: Sequence[str], mode_cols: Sequence[str], median_cols: Sequence[str],
                 statement: Callable[[Mapping[str, str | float]], str], report_path: str | None = None):
        super().__init__()
        self._columns = text_cols, mode_cols, median_cols
        self._statement, self._report_path = statement, report_path

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        if not any(self._columns):
            return SQLTransformer(statement=self._statement({}))
        found = fill_values(dataset, *self._columns)
        rows = found.collect()
        if self._report_path:
            dataset.sparkSession.createDataFrame(rows, found.schema).coalesce(1).write.parquet(self._report_path)
        learned = {r["column_name"]: r["fill_number"] if r["fill_text"] is None else r["fill_text"] for r in rows}
        return SQLTransformer(statement=self._statement({c: v for c, v in learned.items() if v is not None}))
