"""Report aggregates: sum, count and max per group, and a pivot with margins in long form.

Every aggregate is a two-phase hash aggregation (partial on the map side, final after one shuffle on
the group keys), so a hot group is pre-aggregated in every map task and never crosses the network as
raw rows. Margins are computed from the pre-aggregated cells, not from the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import exact_sum


def report_stats(measure: Column) -> list[Column]:
    """sum (0 when all null, added exactly), count of non-null values, max (null when none)."""
    return [
        exact_sum(measure).alias("sum"),
        F.count(measure).alias("count"),
        F.max(measure).alias("max"),
    ]


def combined_stats(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum, count and max per group, from cells that hold those of smaller groups; null keys are left out."""
    return cells.dropna(subset=list(keys)).groupBy(*keys).agg(
        exact_sum("sum").alias("sum"), F.sum("count").alias("count"), F.max("max").alias("max")
    )


def _reject_label(df: DataFrame, row_key: str, col_key: str, label: str) -> DataFrame:
    """Fail the job, while it runs, when a key equals the margin label."""
    clash = (F.col(row_key) == label) | (F.col(col_key) == label)
    return df.where(
        F.when(clash, F.raise_error(F.lit(f"a key equals the margin label {label!r}")))
        .otherwise(F.lit(True))
    )


def pivot_cells(
    df: DataFrame, row_key: str, col_key: str, measure: Column, label: str = "All"
) -> tuple[DataFrame, list[str]]:
    """Pivot cells with margins, long form: (row_key, col_key, total).

    One row for each (row value, column value) pair, zero-filled, plus (row, label),
    (label, column) and (label, label). Rows with a null key are left out first. Returns the
    long form and the sorted column values, which a caller needs to lay out the wide report.
    """
    kept = df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    cells = kept.groupBy(row_key, col_key).agg(exact_sum(measure).alias("_cell"))
    cells = _reject_label(cells, row_key, col_key, label)
    values = [r[0] for r in cells.select(col_key).distinct().orderBy(col_key).collect()]
    zero = F.lit(0.0)
    rows = cells.select(row_key).distinct()
    grid = rows.select(
        row_key, F.explode(F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")).alias(col_key)
    )
    filled = grid.join(cells, [row_key, col_key], "left").select(
        row_key, col_key, F.coalesce(F.col("_cell"), zero).alias("_cell")
    )
    margins = (
        cells.cube(row_key, col_key)
        .agg(exact_sum("_cell").alias("_cell"), F.grouping_id().alias("_g"))
        .where(F.col("_g") > 0)
        .select(
            F.when(F.col("_g").bitwiseAND(2) > 0, F.lit(label)).otherwise(F.col(row_key)).alias(row_key),
            F.when(F.col("_g").bitwiseAND(1) > 0, F.lit(label)).otherwise(F.col(col_key)).alias(col_key),
            "_cell",
        )
    )
    long_form = filled.unionByName(margins).select(
        row_key, col_key, F.col("_cell").alias("total")
    )
    return long_form, values


def widen_pivot(long_form: DataFrame, row_key: str, col_key: str, values: Sequence[str], label: str = "All") -> DataFrame:
    """The wide report: rows down in ascending order with the label row last, columns across."""
    columns = list(values) + [label]
    aliases = [f"_c{i}" for i in range(len(columns))]
    wide = long_form.groupBy(row_key).pivot(col_key, columns).agg(F.first("total"))
    wide = wide.toDF(row_key, *aliases)
    wide = wide.orderBy((F.col(row_key) == label).asc(), F.col(row_key).asc())
    return wide.select(row_key, *[F.col(a).alias(c) for a, c in zip(aliases, columns)])
