"""Session-level settings the jobs read: shared work folder and partition counts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder the session names in spark.checkpoint.dir (or was given
    through SparkContext.setCheckpointDir). On a cluster the setting is
    required: a machine-local folder would be lost with its executor. Only a
    single-machine (local master) session without the setting gets a scratch
    folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session: its own scratch folder is shared by all its tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricewave-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder.

    Each run writes into its own folder, so a rerun never has to delete what an
    earlier run left behind.
    """
    folder = f"{shared_dir(spark)}/pricewave/{job}/{uuid.uuid4().hex}"
    if (made := _passing.get()) is not None:
        made.append(folder)
    return folder


# The run folders made since ``passing_runs`` was entered.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_runs(spark: SparkSession) -> Iterator[None]:
    """Delete the run folders that are made inside the block when it ends.

    For work that repeats for as long as a stream runs, and whose results are
    written elsewhere before the block ends.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            delete_own(spark, folder)


def file_system(spark: SparkSession, path: str):
    """The file system of a path and the path on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process made."""
    fs, found = file_system(spark, path)
    fs.delete(found, True)


def published_dir(spark: SparkSession, name: str) -> str:
    """The fixed place of a published table, the same for every session that shares spark.checkpoint.dir."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/pricewave/published/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Target bytes per partition when a job picks its own partition count.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MAX_PARTITIONS = 200_000


def partitions_for(df) -> int:
    """A partition count for an explicit repartition of ``df``, sized from its estimated bytes.

    Explicit counts are not re-split by adaptive execution, so a fixed
    setting would leave huge partitions on large inputs. Catalyst's size
    estimate (files read, before filters) gives at least one partition per
    TARGET_PARTITION_BYTES, and never fewer than spark.sql.shuffle.partitions.
    """
    floor = shuffle_partitions(df.sparkSession)
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(floor, min(MAX_PARTITIONS, -(-size // TARGET_PARTITION_BYTES)))
