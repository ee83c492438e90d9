"""Fault injection helpers that interrupt a job at each commit point."""

from collections.abc import Callable
from itertools import count
from typing import TypeVar
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tillscope.sources import files

Result = TypeVar("Result")


class Stopped(Exception):
    """Raised after a job writes a batch but before it writes the commit marker."""


def _make_failing_touch(max_commits: int) -> Callable:
    original_touch = files.touch
    call_counter = count()

    def touch(spark, path):
        if next(call_counter) >= max_commits:
            raise Stopped(path)
        original_touch(spark, path)

    return touch


def run_until_interrupted(job: Callable[[], Result], writes: int) -> Result:
    """Run ``job``, allowing ``writes`` commits and raising ``Stopped`` on the next."""
    with patch.object(files, "touch", _make_failing_touch(writes)):
        try:
            return job()
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
            raise Stopped from error


def run_with_restarts(job: Callable[[], Result], writes_per_attempt: int = 1) -> Result:
    """Restart ``job`` until it completes, allowing ``writes_per_attempt`` commits each time."""
    for attempt in range(50):
        try:
            result = run_until_interrupted(job, writes_per_attempt)
        except Stopped:
            continue
        assert attempt > 0, "the job was never stopped"
        return result
    raise AssertionError("the job makes no progress between stops")
