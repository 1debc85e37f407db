"""Run Python functions of this package inside Spark tasks."""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

import lendwise

_SHIPPED: set[str] = set()
_BUILT: dict[tuple[str, str], tuple[object, object]] = {}


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors once, so tasks can import it wherever Spark was started."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(lendwise.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="lendwise-")) / "lendwise_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, Path(root.name) / source.relative_to(root))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of this package.

    Worker processes serve one operator after another, so each task first frees what ``cached``
    keeps for other operators.
    """
    ship_package(df.sparkSession)
    owner = function.__module__
    return df.mapInArrow(lambda batches: _run(function, owner, batches), schema)


def _run(function: Callable, owner: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_others(owner)
    return function(batches)


def release_others(owner: str) -> None:
    """Forget what ``cached`` built for modules other than ``owner``."""
    others = [k for k in _BUILT if k[0] != owner]
    for key in others:
        del _BUILT[key]
    if others:
        gc.collect()  # models whose parts refer to each other stay in memory until then


def cached(build: Callable, shared: Broadcast) -> object:
    """``build(shared.value)``, kept by the worker process for the tasks that follow, until another
    module's operator runs there."""
    key, value = (build.__module__, build.__qualname__), shared.value
    if key not in _BUILT or _BUILT[key][0] is not value:
        _BUILT[key] = (value, build(value))
    return _BUILT[key][1]
