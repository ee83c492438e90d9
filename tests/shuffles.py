"""Helpers for measuring how many rows a job shuffles."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

NO_AUTOMATIC_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def _collect_shuffle_sizes(node) -> list[int]:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _collect_shuffle_sizes(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _collect_shuffle_sizes(node.plan())
    children = node.children()
    sizes = [
        size
        for n in range(children.size())
        for size in _collect_shuffle_sizes(children.apply(n))
    ]
    if node_type == "ShuffleExchangeExec":
        sizes.append(node.metrics().apply("shuffleRecordsWritten").value())
    return sizes


def shuffle_sizes(job: Callable[[], DataFrame]) -> list[int]:
    """Return the row count of each shuffle in the plans for a job's result and Parquet writes."""
    sizes = []

    def measure(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute()
        sizes.extend(_collect_shuffle_sizes(plan))

    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def measure_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            measure(writer._df)
            original_write(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, measure_and_write)

    with patch_writer("parquet"), patch_writer("saveAsTable"):
        measure(job())
    return sizes
