"""Hadoop file system helpers and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder of small text files, accessed through Hadoop to support any storage scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in the folder."""
        return self._files.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create the named subfolder if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, raising FileExistsError if `target` already exists."""
        if self.has(target) or not self._files.rename(
            self._entry(source), self._entry(target)
        ):
            raise FileExistsError(f"{self._path}/{target} was written by another job")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self._path, name)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tillscope/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates lineage, tolerates executor loss and gives the optimizer accurate size
    statistics. The scratch folder is deleted when the Spark application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_shared_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block and delete the scratch folder on exit."""
    spark = rows.sparkSession
    scratch_dir = new_shared_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
