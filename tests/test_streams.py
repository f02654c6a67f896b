"""Streams over tables of one or several files, stopped and started again."""

from __future__ import annotations

import tempfile

from tillroll.streaming import jobs


def test_a_stopped_stream_goes_on_without_double_counting(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sale_txn.parquet")
    tables, state = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    first, second = sales.where("line_no % 2 = 0"), sales.where("line_no % 2 = 1")
    first.repartition(3).write.parquet(f"{tables}/sale_txn.parquet")
    half = jobs.stream_daily_sales(spark, tables, state).count()
    second.repartition(2).write.mode("append").parquet(f"{tables}/sale_txn.parquet")
    resumed = jobs.stream_daily_sales(spark, tables, state).collect()
    whole = jobs.stream_daily_sales(spark, small_dir).collect()
    assert half and sorted(resumed) == sorted(whole)
