"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanweave.sources import files

_SCRATCH_DIR_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            scratch_dir = tempfile.mkdtemp(prefix="loanweave-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return files.join(
        get_scratch_dir(spark), "loanweave", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back to avoid recomputation. Best for tables with many rows and few columns."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of `df` to avoid recomputation. Best for wide tables whose columns are all read."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent callers, only the thread that enabled it disables it."""
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


class Workspace:
    """Context manager for the intermediate tables of a multi-step job.

    Creates a subdirectory of the scratch directory on entry and deletes it on exit. A materialized table no longer
    needs its shuffle files, so they are cleaned up eagerly and only one step's shuffle data is on disk at a time.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._purpose = prefix

    def __enter__(self) -> "Workspace":
        self._folder = new_scratch_path(self.spark, f"{self._purpose}-steps")
        self._system, self._location = files.get_fs_and_path(self.spark, self._folder)
        self._system.mkdirs(self._location)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary Parquet table that is deleted when the context exits."""
        return self._write(df, files.join(self._folder, uuid.uuid4().hex))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a Parquet table that remains readable after the context exits."""
        return self._write(df, new_scratch_path(self.spark, self._purpose))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with _shuffle_cleanup_enabled(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
