"""Keyed upserts into a Parquet table without a table format.

The table is a folder of numbered versions.  Version n holds the rows of as many last merges as the
greatest power of two that divides n: one for odd numbers, all of them for 1, 2, 4, 8 and so on.  A
merge thus writes most rows anew only now and then, and a reader joins a few versions, keeping the
row with the latest version column per key.  A new version counts once its success marker is there,
so readers see the old table or the new one, never a part: a merge that stops half way loses nothing
and can be repeated.  Replaying a batch, or merging batches in another order, leaves the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import workspace
from lendwise.operators.versions import latest_by_key

#: Versions that this process wrote; only these are ever removed.
_WRITTEN: set[str] = set()
#: Names the role of a column (``key`` or ``version``) in the metadata of the stored schema.
_ROLE = "merged_by"


def _numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of all versions, complete or not.  Errors of the store are raised: a table that
    can't be read is not a missing table."""
    if workspace.path_kind(spark, table_path) is None:
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    listed = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    names = [f.getPath().getName() for f in listed]
    return sorted(int(n.removeprefix("v")) for n in names if n.startswith("v") and n[1:].isdigit())


def _first_merge(number: int) -> int:
    """The first merge whose rows version ``number`` holds."""
    return number - (number & -number) + 1


def _current(spark: SparkSession, table_path: str) -> list[int]:
    """The complete versions that make up the table, newest first.  One that was never completed
    replaces nothing, so those before it still count."""
    found = []
    for number in reversed(_numbers(spark, table_path)):
        if (not found or number < _first_merge(found[-1])) and workspace.is_written(spark, f"{table_path}/v{number}"):
            found.append(number)
    return found


def merge_latest(spark: SparkSession, table_path: str, batch: DataFrame, key: str, version_col: str) -> None:
    """Merge ``batch`` into the table at ``table_path``: a row replaces the stored row of its key only
    if its ``version_col`` is later (rows tied on key and version are identical).

    One merge runs at a time.  Versions that made up the table before it stay for readers that still
    use them; older ones are removed if this process wrote them.
    """
    numbers, current = _numbers(spark, table_path), _current(spark, table_path)
    number = numbers[-1] + 1 if numbers else 1
    replaced = [spark.read.parquet(f"{table_path}/v{n}").select(*batch.columns) for n in current if n >= _first_merge(number)]
    roles = {key: "key", version_col: "version"}
    combined = latest_by_key(reduce(DataFrame.unionByName, replaced, batch), key, version_col)
    written = f"{table_path}/v{number}"
    combined.select(*(F.col(c).alias(c, metadata={_ROLE: roles[c]}) if c in roles else c for c in batch.columns)).write.parquet(written)
    _WRITTEN.add(written)
    for number in set(numbers) - set(current):
        old = f"{table_path}/v{number}"
        if old in _WRITTEN:
            path = spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _WRITTEN.discard(old)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a merged table, one for each key."""
    versions = [spark.read.parquet(f"{table_path}/v{number}") for number in _current(spark, table_path)]
    if not versions:
        raise FileNotFoundError(f"no merged table at {table_path}")
    newest = versions[0]
    roles = {field.metadata[_ROLE]: field.name for field in newest.schema if _ROLE in field.metadata}
    if len(versions) == 1 or not roles:  # without roles, each version is a whole table
        return newest
    return latest_by_key(reduce(DataFrame.unionByName, (v.select(*newest.columns) for v in versions)), roles["key"], roles["version"])
