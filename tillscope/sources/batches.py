"""Atomic batch writes, committed with a completion marker file."""

import re
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from tillscope.sources import files

COMPLETION_MARKER = "_COMPLETE"
BATCH_COLUMN = "batch"


class Batch(NamedTuple):
    number: int
    name: str
    path: str


def list_complete_batches(spark: SparkSession, folder: str) -> list[Batch]:
    """List the committed batches in ``folder``, oldest first, ignoring partial writes."""
    batches = []
    for marker_path in files.find(
        spark, folder, f"{BATCH_COLUMN}=*/{COMPLETION_MARKER}"
    ):
        path = marker_path.removesuffix(f"/{COMPLETION_MARKER}")
        number, name = re.search(r"=(\d+)-([^/]+)-[0-9a-f]+$", path).groups()
        batches.append(Batch(int(number), name, path))
    return batches


def write_batch(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` with a new subfolder path, commit the batch, and return the path.

    Nothing is renamed, overwritten or deleted, so this is as safe on an object store as on HDFS.
    Concurrent writers to the same folder are not supported.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(
            f"a batch name may hold letters, digits and ._- only, unlike {name!r}"
        )
    number = (
        max((batch.number for batch in list_complete_batches(spark, folder)), default=0)
        + 1
    )
    path = f"{folder}/{BATCH_COLUMN}={number:010d}-{name}-{uuid4().hex[:12]}"
    write(path)
    files.touch(spark, f"{path}/{COMPLETION_MARKER}")
    return path
