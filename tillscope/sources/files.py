"""Hadoop file system operations that Spark's readers and writers do not expose."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths under ``folder`` that match a glob, on any Hadoop file system."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` to ``target``, overwriting any existing file."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _resolve_path(spark, source)
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source_path, fs.makeQualified(hadoop_fs.Path(target)), options)


def write_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, True).close()


@contextmanager
def flagged(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a marker file on entry and delete it on success. It remains if the block raises."""
    write_empty_file(spark, path)
    yield
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, False)


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False):
        """Create the folder. If ``hidden``, Spark ignores it when reading ``parent``."""
        self.path = f"{parent}/{'_' * hidden}tillscope-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
