"""Running totals that handle skew by splitting each key into 15-minute buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.times import epoch_quarter_hour


def running_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    *,
    newest_first: bool = False,
    **measures: Column,
) -> DataFrame:
    """Sum each measure per key and timestamp, with its preceding total as ``<name>_before``.

    Rows are first aggregated by timestamp. One window then runs within each key's 15-minute bucket
    and another over the bucket totals, so a window partition holds at most one bucket's timestamps
    or one row per bucket.
    """
    direction = F.desc if newest_first else F.asc
    sums_df = (
        df.groupBy(key, time_col)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumn("_slice", epoch_quarter_hour(F.col(time_col)))
    )

    def sum_preceding(name: str, order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_offsets = (
        sums_df.groupBy(key, "_slice")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            key,
            "_slice",
            *[sum_preceding(n, "_slice", key).alias(f"{n}_before") for n in measures],
        )
    )
    totals = {
        f"{name}_before": F.col(f"{name}_before")
        + sum_preceding(name, time_col, key, "_slice")
        for name in measures
    }
    return (
        sums_df.join(bucket_offsets, [key, "_slice"]).withColumns(totals).drop("_slice")
    )
