"""Cleaning a table: trim headers and text cells, normalise nulls, type, drop blank and duplicate rows.

All steps are narrow projections and filters except the final distinct, which is one hash
aggregation: Spark combines rows map-side before the shuffle, and the shuffle hashes on every
column, so even a heavily repeated row is spread by its full value, not by a single hot key.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import (
    BOOLEAN_WORDS,
    DAY_FORMAT,
    INTEGER_NUMERAL,
    WHITESPACE,
    filled_cell,
    is_numeral,
    strip_cell,
    to_day,
    to_number,
)


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; case is kept.

    Names equal once trimmed and case-folded are rejected, since Spark resolves names without
    regard to case.
    """
    names = [n.strip(WHITESPACE) for n in df.columns]
    folded = [n.casefold() for n in names]
    clashes = sorted({n for n, f in zip(names, folded) if folded.count(f) > 1})
    if clashes:
        raise ValueError(f"column names clash once trimmed and case-folded: {clashes}")
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_cells(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip outer white space from every text cell; nulls and other columns are untouched."""
    chosen = set(string_columns(df) if columns is None else columns)
    return df.select(
        *[strip_cell(quoted(c)).alias(c) if c in chosen else quoted(c) for c in df.columns]
    )


def nullify_cells(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip text cells and turn null tokens into nulls.

    These are two projections, since Java runs the code of a very long one many times slower.
    """
    chosen = set(string_columns(df) if columns is None else columns)
    return trim_cells(df, chosen).select(
        *[filled_cell(quoted(c)).alias(c) if c in chosen else quoted(c) for c in df.columns]
    )


def any_filled(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [quoted(c).isNotNull() for c in columns])


def drop_blank_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with at least one non-null cell among ``columns`` (default: all)."""
    return df.where(any_filled(df.columns if columns is None else columns))


def type_cells(
    df: DataFrame, numbers: Iterable[str] = (), days: Iterable[str] = ()
) -> DataFrame:
    """Turn cleaned number cells into doubles and day cells into dates; untypable text is null."""
    numbers, days = set(numbers), set(days)

    def typed(c: str) -> Column:
        if c in numbers:
            return to_number(quoted(c)).alias(c)
        if c in days:
            return to_day(quoted(c)).alias(c)
        return quoted(c)

    return df.select(*[typed(c) for c in df.columns])


def clean_table(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    numbers: Iterable[str] = (),
    days: Iterable[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """The full cleaning of one source.

    Keeps ``columns`` (default: all), cleans their text cells, types numbers and days, drops rows
    whose kept cells are all null and returns one row per distinct value, null equal to null.
    """
    df = trim_headers(df)
    if columns is not None:
        df = df.select(*[quoted(c) for c in columns])
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    df = nullify_cells(df)
    df = type_cells(df, numbers, days)
    return distinct_filled(df)


def clean_typed_table(df: DataFrame) -> DataFrame:
    """The full cleaning of a source that has its types already: NaN counts as null too."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    numbers = df.select(*[F.nanvl(quoted(c), F.lit(None)).alias(c) if c in floating else quoted(c) for c in df.columns])
    return clean_table(numbers)


def inferred_types(df: DataFrame, day_format: str = DAY_FORMAT, typed: Collection[str] | None = None) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, from one pass over all rows.

    Types are bigint, double, boolean, date (days in ``day_format``) and string. A column without
    values is a double, as CSV readers have it. With ``typed``, only columns of these names are looked at.
    """
    columns = [c for c in string_columns(df) if typed is None or c in typed]
    if not columns:
        return {}

    def fits(c: Column) -> dict[str, Column]:
        return {
            "bigint": c.rlike(INTEGER_NUMERAL) & c.try_cast("bigint").isNotNull(),
            "double": is_numeral(c),
            "boolean": F.lower(c).isin(*BOOLEAN_WORDS),
            "date": to_day(c, day_format).isNotNull(),
        }

    kinds = list(fits(F.lit("")))
    counts = df.agg(
        *[F.count(quoted(c)).alias(f"{i}_all") for i, c in enumerate(columns)],
        *[F.count_if(test).alias(f"{i}_{kind}") for i, c in enumerate(columns) for kind, test in fits(quoted(c)).items()],
    ).first()
    found = {}
    for i, c in enumerate(columns):
        filled = counts[f"{i}_all"]
        found[c] = next((k for k in kinds if counts[f"{i}_{k}"] == filled), "string") if filled else "double"
    return found


def clean_untyped_table(df: DataFrame, day_format: str = DAY_FORMAT, typed: Collection[str] | None = None) -> DataFrame:
    """The full cleaning of a source whose column types are not known: they are inferred.

    Columns not named in ``typed`` stay text; by default none is left out.
    """
    df = nullify_cells(trim_headers(df))
    types = inferred_types(df, day_format, typed)

    def typed(c: str) -> Column:
        kind = types.get(c, "string")
        if kind == "string":
            return quoted(c)
        return (to_day(quoted(c), day_format) if kind == "date" else quoted(c).cast(kind)).alias(c)

    return distinct_filled(df.select(*[typed(c) for c in df.columns]))


def distinct_filled(df: DataFrame) -> DataFrame:
    """One row per distinct value, null equal to null, leaving out the all-null row.

    The blank test rides along the de-duplicating aggregation as a ``max`` of a per-row flag, so
    it is evaluated once per row on already cleaned columns and filtered after the aggregation;
    a plain filter would be pushed below the projections and repeat the whole cleaning.
    """
    columns = df.columns
    return (
        df.withColumn("_filled", any_filled(columns))
        .groupBy(*[quoted(c) for c in columns])
        .agg(F.max("_filled").alias("_filled"))
        .where(F.col("_filled"))
        .select(*[quoted(c) for c in columns])
    )
