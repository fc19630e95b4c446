"""Directory access on any Spark-supported file system, and scratch tables in the cluster's shared directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options for tables dominated by IDs and addresses, which compress poorly with Spark's default, Snappy.
DENSE_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Matches the characters that make Spark interpret a path as a glob pattern.
GLOB_CHARACTER = r"[*?\[\]{}\\]"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so it uses the same credentials as Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._files.makeQualified(path)
        self.uri: str = self._folder.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or a path inside it, exists."""
        return self._files.exists(self._path(self._folder, name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the sorted entry names in the directory or a subdirectory; empty if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._files.listStatus(self._path(self._folder, subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target = self._path(self._folder, name)
        temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} already exists")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory. The target must not exist."""
        target = self._path(self._folder, new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(self._folder, name), target
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[str]:
        """Create a scratch directory and delete it when the `with` block exits."""
        folder = cls(spark, new_scratch_location(spark))
        folder._files.mkdirs(folder._folder)
        try:
            yield folder.uri
        finally:
            folder._files.delete(folder._folder, True)


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat paths as glob patterns."""
    return re.sub(GLOB_CHARACTER, r"\\\g<0>", path)


def new_scratch_location(spark: SparkSession) -> str:
    """An unused path in the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables created in the block, including those from nested calls."""
    with Folder.temporary(spark) as scratch_dir:
        token = _scratch_scope.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    rows: DataFrame, scratch_dir: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a scratch table, under `scratch_dir` if given, and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning and has a known size, which
    Spark uses to decide whether to broadcast it. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_dir or _scratch_scope.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_location(spark)
    )
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))
