"""Import files in arrival order, retrying rejected files until no more can be loaded."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.ingest.by_file import FILE_COLUMNS
from tillscope.ingest.export import export_dataset
from tillscope.ingest.status import Status
from tillscope.ingest.warehouse import Warehouse
from tillscope.plans.together import union_all


def import_with_retries(
    warehouse: Warehouse, lines: DataFrame, export_folder: str, job_name: str
) -> DataFrame:
    """Import all files, retry rejected ones until a run loads nothing, and report on each file.

    A file that arrived before its parents loads in a later run. The table hierarchy is three levels
    deep, so there are at most four runs. The tables are exported after the first run and at the
    end. Restarting with the same ``job_name`` resumes an interrupted job.
    """

    def export() -> None:
        export_dataset(
            warehouse.spark, warehouse.dataset(), export_folder, extensions=["tsv"]
        )

    is_loaded = F.col("status") == Status.LOADED.label
    reports = []
    for run in count(1):
        warehouse.import_files(lines, f"{job_name}.{run}", parents_first=False)
        reports.append(
            warehouse.report.read_batch(f"{job_name}.{run}").withColumn(
                "run", F.lit(run)
            )
        )
        if reports[-1].filter(is_loaded).isEmpty():
            break
        if run == 1:
            export()
    export()
    return (
        union_all(reports)
        .groupBy(FILE_COLUMNS)
        .agg(
            F.min_by("status", "run").alias("first_status"),
            F.max_by("status", "run").alias("final_status"),
            F.max(F.when(is_loaded, F.col("run"))).alias("loaded_in_run"),
            F.sum(F.when(is_loaded, F.col("line_count")).otherwise(0)).alias(
                "rows_added"
            ),
        )
    )
