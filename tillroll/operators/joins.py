"""Key discovery and chained left joins that enrich a fact table with lookups.

A lookup join keeps every fact row, multiplies it by repeated lookup keys and, by default, lets a
null key match a null key. Two physical strategies:

* **Broadcast**, when a bounded job proves the lookup small (rows and bytes). The fact side is not
  shuffled at all, so hot keys cost nothing.
* **Salted shuffle** otherwise. One map-side-combined count of the fact keys finds keys holding
  more rows than one task should join; their fact rows are spread over several salts and their
  lookup rows copied once per salt, so no task receives a whole hot key. Adaptive execution's skew
  handling stays on as a second line of defence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest lookup broadcast to every executor: rows and UTF-8 bytes of its text and fixed columns.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Fact rows one join task should receive for a single key before the key is salted.
ROWS_PER_TASK = 2_000_000


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def shared_columns(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Names present, exactly and case-sensitively, on both sides, in left order."""
    right_set = set(right)
    return [c for c in left if c in right_set]


@dataclass(frozen=True)
class JoinStep:
    """One link of a chain: the fact-side key and the lookup-side key."""

    left_key: str
    right_key: str


def discover_keys(
    sources: Sequence[tuple[str, Sequence[str]]],
    keys: Sequence[str | tuple[str, str] | None] | None = None,
) -> list[JoinStep]:
    """Resolve the key of each neighbouring pair of sources.

    ``sources`` is the chain as (name, columns). Candidates are the names shared by the two
    neighbours. With no explicit key, the only candidate is the key; none or several is an
    error naming the pair. An explicit key is a shared name or a (left, right) pair of names.
    """
    steps = []
    for i in range(1, len(sources)):
        (left_name, left_cols), (right_name, right_cols) = sources[i - 1], sources[i]
        given = keys[i - 1] if keys is not None and i - 1 < len(keys) else None
        if isinstance(given, tuple):
            steps.append(JoinStep(*given))
            continue
        candidates = shared_columns(left_cols, right_cols)
        if given is not None:
            if given not in candidates:
                raise ValueError(
                    f"key {given!r} is not a column of both {left_name} and {right_name}"
                )
            steps.append(JoinStep(given, given))
        elif not candidates:
            raise ValueError(f"{left_name} and {right_name} share no column to join on")
        elif len(candidates) > 1:
            raise ValueError(
                f"{left_name} and {right_name} share several columns, choose one: {candidates}"
            )
        else:
            steps.append(JoinStep(candidates[0], candidates[0]))
    return steps


def folded_name(name: str) -> str:
    """A column name reduced to its letters and digits, ignoring case."""
    return "".join(c for c in name.casefold() if c.isalnum()) or name


def chain_from(sources: Mapping[str, Sequence[str]], primary: str) -> tuple[list[str], list[tuple[str, str]]]:
    """The order in which to join sources, given as name and columns, and the key of each join.

    Each source is joined to ``primary`` and the ones before it on the only column that it shares with them. Columns are
    the same if their names fold to the same text. Neither the order of the sources nor spelling changes the result.
    """
    if primary not in sources:
        raise ValueError(f"there is no source {primary!r}")
    columns = {name: {folded_name(c): c for c in names} for name, names in sources.items()}
    for name, names in sources.items():
        if len(columns[name]) < len(names):
            raise ValueError(f"columns of {name} differ only in case, spaces or punctuation: {list(names)}")
    joined, order, keys = columns.pop(primary), [primary], []
    while columns:
        shared = {name: sorted(joined.keys() & found.keys()) for name, found in columns.items()}
        unclear = {name: both for name, both in shared.items() if len(both) > 1}
        if unclear:
            raise ValueError(f"sources that could be joined on several columns: {unclear}")
        ready = [name for name, both in shared.items() if both]
        if not ready:
            raise ValueError(f"sources that share no column with the others: {sorted(columns)}")
        name = min(ready, key=lambda n: (sorted(columns[n]), n))
        found, key = columns.pop(name), shared[name][0]
        order.append(name)
        keys.append((joined[key], found[key]))
        joined = found | joined  # of a key, the name used first stays
    return order, keys


def suffixed_names(
    left: Sequence[str], right: Sequence[str], left_key: str, right_key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[list[str], list[str]]:
    """Output names of a left join: shared non-key names get suffixes; the right key is dropped.

    Raises when a suffixed name would equal another output name.
    """
    right_rest = [c for c in right if c != right_key]
    shared = set(left) & set(right_rest)
    shared.discard(left_key)
    left_out = [c + suffixes[0] if c in shared else c for c in left]
    right_out = [c + suffixes[1] if c in shared else c for c in right_rest]
    everything = left_out + right_out
    if len(set(everything)) != len(everything):
        dupes = sorted({c for c in everything if everything.count(c) > 1})
        raise ValueError(f"join output names collide after suffixing: {dupes}")
    return left_out, right_out


def _measured(df: DataFrame) -> DataFrame:
    """One row: rows and bytes of ``df``, added up within each task first."""
    width = sum(
        (F.coalesce(F.octet_length(F.col(_q(f.name)).cast("string")), F.lit(0)) for f in df.schema.fields),
        F.lit(0),
    )
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b"))


def fits_broadcast(
    tables: Sequence[DataFrame],
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> list[bool]:
    """For each table, whether one counting job proves it small enough to broadcast."""
    if not tables:
        return []
    sizes = [
        _measured(t).withColumn("i", F.lit(i)) for i, t in enumerate(tables)
    ]
    union = sizes[0]
    for s in sizes[1:]:
        union = union.unionByName(s)
    found = {r["i"]: r for r in union.collect()}
    return [found[i]["n"] <= max_rows and (found[i]["b"] or 0) <= max_bytes for i in range(len(tables))]


def _size_bound(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    return fits_broadcast([df], max_rows, max_bytes)[0]


def _key_match(left: Column, right: Column, match_nulls: bool) -> Column:
    return left.eqNullSafe(right) if match_nulls else left == right


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str | None = None,
    *,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast: bool | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left outer equi-join of ``fact`` to ``lookup``; the key appears once, from the left.

    ``broadcast`` is the outcome of :func:`fits_broadcast` when the caller already checked the
    lookup; by default the check runs here.
    """
    right_key = right_key or left_key
    kinds = [isinstance(df.schema[k].dataType, StringType) for df, k in ((fact, left_key), (lookup, right_key))]
    if kinds[0] != kinds[1]:
        raise ValueError(f"join key {left_key!r} is text on one side and not on the other")
    left_out, right_out = suffixed_names(fact.columns, lookup.columns, left_key, right_key, suffixes)
    f = fact.toDF(*[f"_l{i}" for i in range(len(fact.columns))])
    rk = "_rk"
    right_rest = [c for c in lookup.columns if c != right_key]
    r = lookup.select(
        F.col(_q(right_key)).alias(rk),
        *[F.col(_q(c)).alias(f"_r{i}") for i, c in enumerate(right_rest)],
    )
    lk = f"_l{fact.columns.index(left_key)}"
    out_cols = [F.col(f"_l{i}").alias(n) for i, n in enumerate(left_out)] + [
        F.col(f"_r{i}").alias(n) for i, n in enumerate(right_out)
    ]

    if broadcast is None:
        broadcast = _size_bound(r, broadcast_max_rows, broadcast_max_bytes)
    if broadcast:
        joined = f.join(F.broadcast(r), _key_match(f[lk], r[rk], match_nulls), "left")
        return joined.select(*out_cols)

    # Salted shuffle join: only keys with more fact rows than one task should take are split.
    counts = f.groupBy(F.col(lk).alias("_hk")).agg(F.count(F.lit(1)).alias("_hn"))
    hot = counts.where(F.col("_hn") > rows_per_task).select(
        "_hk", F.ceil(F.col("_hn") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )
    if not match_nulls:
        hot = hot.where(F.col("_hk").isNotNull())
    if _size_bound(hot, broadcast_max_rows, broadcast_max_bytes):
        hot = F.broadcast(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in f.columns]), F.coalesce("_salts", F.lit(1)))
    if not match_nulls:  # rows without a key find nothing, so any task can take them
        spread = F.when(F.col(lk).isNull(), F.xxhash64(*[F.col(c) for c in f.columns])).otherwise(spread)
    f_salted = f.join(hot, f[lk].eqNullSafe(hot["_hk"]), "left").select(
        *[F.col(c) for c in f.columns],
        spread.alias("_ls"),
    )
    r_salted = r.join(hot, r[rk].eqNullSafe(hot["_hk"]), "left").select(
        *[F.col(c) for c in r.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_rs"),
    )
    joined = f_salted.join(
        r_salted,
        _key_match(f_salted[lk], r_salted[rk], match_nulls) & (f_salted["_ls"] == r_salted["_rs"]),
        "left",
    )
    return joined.select(*out_cols)


def enrich(
    tables: Sequence[DataFrame],
    steps: Sequence[JoinStep],
    *,
    match_nulls: bool = True,
    **join_options,
) -> DataFrame:
    """Left-deep chain of lookup joins in the given order; one table passes through unchanged.

    Each step joins the accumulated table on its left key. Of a left key that an earlier step
    suffixed, the copy of the table joined last is used.
    """
    if len(steps) != len(tables) - 1:
        raise ValueError("need exactly one join step per neighbouring pair of tables")
    small = fits_broadcast(
        list(tables[1:]),
        join_options.get("broadcast_max_rows", BROADCAST_MAX_ROWS),
        join_options.get("broadcast_max_bytes", BROADCAST_MAX_BYTES),
    )
    result = tables[0]
    for step, lookup, fits in zip(steps, tables[1:], small):
        left_key = step.left_key
        if left_key not in result.columns:  # suffixed: the previous table's copy, else the older one
            left_key = next((left_key + s for s in ("_y", "_x") if left_key + s in result.columns), left_key)
        if left_key not in result.columns:
            raise ValueError(f"join key {step.left_key!r} is not a column of the joined table")
        result = lookup_join(
            result, lookup, left_key, step.right_key, match_nulls=match_nulls, broadcast=fits,
            **join_options,
        )
    return result
