"""Keeping a table's other columns out of the way of an operator's own."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def reads(*needed: str) -> Callable:
    """Let a function from documents to documents work on tables with columns of any name.

    Columns other than ``needed`` are renamed while the function runs, so that they can't clash with columns
    that it adds for itself.
    """

    def wrap(stage: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        @wraps(stage)
        def run(docs: DataFrame) -> DataFrame:
            aside = {name: f"_aside_{i}" for i, name in enumerate(docs.columns) if name not in needed}
            return stage(docs.withColumnsRenamed(aside)).toDF(*docs.columns)

        return run

    return wrap
