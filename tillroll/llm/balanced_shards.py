"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. They start spread evenly over the shards; in each round the
documents of groups that are still split give up their places and go to the shard that holds most of
their neighbours. Free places and those given up in the same round are open to all of them, so full
shards exchange documents. Those that find no place at home share out the places left, group after
group. Rounds end when the number of links between shards no longer falls. Documents without links
belong nowhere in particular: they only use room, and fill the shards up at the end, so that row counts
differ by one at most however the linked ones moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import number_rows
from tillroll.session import saved

SHARDS = 24


def _pick(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v) for v in values)), index + 1)


def _loads(linked: DataFrame, shards: int) -> list[int]:
    held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    return [held.get(s, 0) for s in range(shards)]


def _shard_at(place: Column, sizes: list[int]) -> Column:
    """The shard of a place, counted from 1 through shards with so many places each."""
    return sum(((place > sum(sizes[:s])).cast("int") for s in range(1, len(sizes))), F.lit(0))


def _split_groups(linked: DataFrame) -> DataFrame:
    """Groups in several shards: ``home``, where most of a group is, its size and the links that are cut."""
    strength = F.struct(F.col("n"), F.xxhash64("group", "shard").alias("tie"), F.col("shard"))
    here = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
    groups = here.groupBy("group").agg(F.max(strength)["shard"].alias("home"), F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("pairs"))
    cut = F.expr("(members * members - pairs) div 2")
    return saved(groups.select("group", "home", "members", cut.alias("cut")).where("cut > 0"), "shard-splits")


def _exchange(linked: DataFrame, split: DataFrame, capacity: list[int]) -> DataFrame:
    """Let the documents of split groups deal out the free places and their own anew."""
    shards = range(len(capacity))
    moving = saved(linked.join(split.drop("cut"), "group", "left"), "shard-moves")
    settled, moving = moving.where("home is null"), moving.where("home is not null")
    places = [c - n for c, n in zip(capacity, _loads(settled, len(capacity)))]
    counts = {r["home"]: r["count"] for r in moving.groupBy("home").count().collect()}
    asked = [counts.get(s, 0) for s in shards]
    # Large groups first: they have most links to lose.
    order = [F.col("home"), F.col("members").desc(), F.col("group"), F.col("doc_id")]
    asking = number_rows(moving, order, "place", "long")
    fits = F.col("place") - _pick([sum(asked[:s]) for s in shards], F.col("home")) <= _pick(places, F.col("home"))
    columns = [c for c in linked.columns if c != "shard"]
    moved = settled.select(*columns, "shard").unionByName(asking.where(fits).select(*columns, F.col("home").alias("shard")))
    if any(a > p for a, p in zip(asked, places)):
        left = [max(0, p - a) for a, p in zip(asked, places)]
        others = number_rows(asking.where(~fits).select(columns), [F.col("group"), F.col("doc_id")], "place", "long")
        moved = moved.unionByName(others.select(*columns, _shard_at(F.col("place"), left).alias("shard")))
    return saved(moved, "shard-labels")


def propagate(linked: DataFrame, capacity: list[int]) -> DataFrame:
    """Move linked documents to their neighbours' shards, never above a shard's capacity, while that cuts fewer links."""
    split = _split_groups(linked)
    cut = split.agg(F.sum("cut")).first()[0]
    while cut:
        moved = _exchange(linked, split, capacity)
        split = _split_groups(moved)
        before, cut = cut, split.agg(F.sum("cut")).first()[0]
        if cut and cut >= before:
            break
        linked = moved
    return linked


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` has doc_id and text. Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32,
    law (``rows``), shard, slot (without gaps from 0 in each shard) and grown_shard (null under this
    law). A null text counts as an empty one; repeated rows are documents of their own. A group of equal
    texts that is larger than a shard fills several.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group"),
        ),
        "shard-rows",
    )
    sizes = rows.groupBy("group").agg((F.count(F.lit(1)) > 1).alias("linked"))
    rows = saved(rows.join(sizes, "group"), "shard-links")
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    start = number_rows(rows.where("linked"), [F.xxhash64("doc_id"), F.col("doc_id"), F.col("group")], "place", "long")
    dealt = saved(start.withColumn("shard", ((F.col("place") - 1) % shards).cast("int")).drop("place"), "shard-labels")
    linked = propagate(dealt, capacity)
    load = _loads(linked, shards)
    begins = [sum(load[:s]) for s in range(shards)]
    placed = number_rows(linked, [F.col("shard"), F.col("group"), F.col("doc_id")], "place", "long")
    placed = placed.withColumn("slot", F.col("place") - 1 - _pick(begins, F.col("shard")))
    room = [c - n for c, n in zip(capacity, load)]
    filled = [sum(room[:s]) for s in range(shards)]
    free = number_rows(rows.where("not linked"), [F.xxhash64("doc_id"), F.col("doc_id"), F.col("group")], "place", "long")
    free = free.withColumn("shard", _shard_at(F.col("place"), room))
    free = free.withColumn("slot", F.col("place") - 1 - _pick(filled, F.col("shard")) + _pick(load, F.col("shard")))
    return placed.unionByName(free).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
