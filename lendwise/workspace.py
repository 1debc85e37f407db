"""Where jobs keep the tables, models and checkpoints they write.

All output lives under the session's ``spark.checkpoint.dir``, which on a cluster
must name a shared folder (HDFS, object store).  A local session without that
setting gets a fresh temporary folder; a cluster session without it is refused,
because a machine-local folder would lose data when an executor goes away.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running lendwise jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="lendwise-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def fresh_path(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, for one run of ``job``."""
    return f"{work_root(spark)}/lendwise/{job}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A path fixed by the job name and its inputs, so a rerun replaces its own output."""
    digest = hashlib.sha256("\x1f".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/lendwise/{job}/{digest}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder", "file", or None if nothing is there; works for every store that Spark reads.
    A store that can't be reached raises its error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    return "folder" if files.getFileStatus(target).isDirectory() else "file"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end."""
    return path_kind(spark, f"{path}/_SUCCESS") is not None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used for intermediate tables that a plan reads several times (for example
    a table of distinct values joined back to itself), so the input behind
    them is scanned and shuffled once, and a lost executor recomputes nothing
    upstream of the checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
