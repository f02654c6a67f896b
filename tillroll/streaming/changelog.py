"""An idempotent changelog sink for streaming aggregations, and its read-time merge.

Each micro-batch of updated aggregate rows is written by ``foreachBatch`` into its own
``batch=<id>`` folder with overwrite, so replaying a batch after a failure rewrites the same
folder and changes nothing. The current table is the latest version of each key across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each batch's updated rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The latest version of every key in a changelog (the highest batch id wins)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress and state live in ``checkpoint``."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
