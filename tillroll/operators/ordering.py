"""Global positions and running totals over a total order, computed without a single-task window.

A window with ORDER BY and no PARTITION BY moves every row into one task. Instead the rows are
range-partitioned and sorted by Spark, tagged with their partition and in-partition sequence
number, and checkpointed to the shared folder so every later read sees the same partitions. Per
partition counts (one row per partition) give each partition's offset, which a broadcast join adds
back. Work and memory per task stay proportional to one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def _frozen_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    return tagged.checkpoint(eager=True)


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "row_num", dtype: str = "int"
) -> DataFrame:
    """Add the 1-based position of each row under ``order`` (which should be a total order).

    Use ``dtype="long"`` for tables that may hold more than two billion rows.
    """
    tagged = _frozen_order(df, order)
    parts = tagged.groupBy("_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    offsets = parts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_before")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast(dtype)
    )
    return out.drop("_part", "_seq", "_first", "_before")


def running_totals(
    df: DataFrame, order: Sequence[Column], value: str, position: str, running: str
) -> DataFrame:
    """Add the 1-based position and the running sum of ``value`` up to and including each row.

    ``value`` should be exact (decimal) so that running sums do not depend on partitioning.
    """
    tagged = _frozen_order(df, order)
    parts = tagged.groupBy("_part").agg(
        F.min("_seq").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).alias("_v"),
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_v").over(before).alias("_vbefore"),
    )
    within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        tagged.withColumn("_vrun", F.sum(value).over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int"))
        .withColumn(
            running, F.coalesce(F.col("_vbefore"), F.lit(0).cast(tagged.schema[value].dataType)) + F.col("_vrun")
        )
    )
    return out.drop("_part", "_seq", "_first", "_before", "_vbefore", "_vrun")
