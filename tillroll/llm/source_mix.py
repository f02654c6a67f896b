"""Mixing sources to target weights, by pivotal rounding of fractional copies.

Each source gets a share of all words by its weight, but no more than a few times what it has. Every
document of a source should then occur target / size times, which is rarely a whole number. Whole
copies are given at once. The fractions are rounded in pairs: words are moved at random from one
document's fraction to the other's until one of them is 0 or 1, so that the expected copies of each
document and the words taken from the source stay as they were. Groups of documents do this at the
same time, and what is left open in each meets in the next level of a tree, until one document per
source is open. Draws depend only on the data, so every run gives the same mix.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import reads
from tillroll.operators.ordering import number_rows
from tillroll.session import saved, ship_package

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Documents that one leaf of the tree rounds, and open ones that meet in a node above.
LEAF_ROWS = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def pivotal(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Round ``shares`` to 0 or 1 in pairs, keeping sum(sizes * shares); at most one stays open.

    With ``last``, that one is rounded at random too. Documents without words are rounded alone.
    """
    shares = shares.copy()
    draws = rng.random(len(shares) + 1)
    held = -1
    for i in range(len(shares)):
        if not 0 < shares[i] < 1:
            continue
        if sizes[i] == 0:
            shares[i] = draws[i] < shares[i]
            continue
        if held < 0:
            held = i
            continue
        up = min((1 - shares[held]) * sizes[held], shares[i] * sizes[i])
        down = min(shares[held] * sizes[held], (1 - shares[i]) * sizes[i])
        moved = up if draws[i] * (up + down) < down else -down
        for k, words in ((held, moved), (i, -moved)):
            share = shares[k] + words / sizes[k]
            shares[k] = round(share) if abs(share - round(share)) < 1e-12 else share
        held = held if 0 < shares[held] < 1 else i if 0 < shares[i] < 1 else -1
    if last and held >= 0:
        shares[held] = draws[-1] < shares[held]
    return shares


def node_rounding(level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rounding of the rows of one tree node, large documents first, so that a small one stays open."""

    def round_node(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "unit"], ascending=[False, True], ignore_index=True)
        source = frame["source"].iloc[0]
        name = zlib.crc32(source.encode()) if isinstance(source, str) else 1 << 32
        rng = np.random.default_rng([level, int(frame["node"].iloc[0]), name])
        frame["share"] = pivotal(frame["size"].to_numpy(float), frame["share"].to_numpy(), rng, last)
        return frame

    return round_node


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_docs, target) from rows with source and size.

    Sources in order of their names, null last, take the weights in turn. A target ends at ``most``
    times the source's size; what is over is shared out again by weight until no target is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    placed = number_rows(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    placed = saved(placed.withColumn("weight", weight), "mix-sources")
    most_words = F.col("source_size") * F.lit(float(most))
    level, capped, before = 0.0, 0, -1
    while capped != before:
        before = capped
        full = most_words < F.col("weight") * level
        row = placed.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, most_words).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"),
            F.count_if(full).alias("capped"),
        ).first()
        if row["free"]:
            level = (row["words"] - row["fixed"]) / row["free"]
        capped = placed.where(most_words < F.col("weight") * level).count()
    return placed.select("source", "source_size", "n_docs", F.least(most_words, F.col("weight") * level).alias("target"))


def copies_by_document(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns unit (a hash of these three), doc_id, source, size
    (words of the whole text; null: 0), source_size, target and copies. Repeated rows are rounded like
    separate documents.
    """
    ship_package(docs.sparkSession)
    sized = saved(
        docs.select(
            F.xxhash64("doc_id", "text", "source").alias("unit"), "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = saved(source_targets(sized), "mix-targets")
    leaves = F.ceil(F.col("n_docs") / LEAF_ROWS)
    named = targets.withColumnRenamed("source", "_source").withColumn("leaves", leaves)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "unit", "doc_id", "source", "size", "source_size", "target",
        F.floor(expected).alias("copies"), (expected - F.floor(expected)).alias("share"),
        F.pmod(F.xxhash64("unit"), "leaves").alias("node"),
    )
    width = targets.agg(F.max(leaves)).first()[0] or 1
    done, level = [], 0
    while True:
        last = width == 1
        rounded = saved(rows.groupBy("source", "node").applyInPandas(node_rounding(level, last), rows.schema), "mix-level")
        still_open = (F.col("share") > 0) & (F.col("share") < 1)
        done.append(rounded.where(~still_open))
        if last:
            break
        rows = rounded.where(still_open).withColumn("node", F.floor(F.col("node") / LEAF_ROWS))
        width, level = -(-width // LEAF_ROWS), level + 1
    taken = done[0]
    for more in done[1:]:
        taken = taken.unionByName(more)
    return taken.withColumn("copies", (F.col("copies") + F.col("share")).cast("long")).drop("share", "node")


def words_taken(docs: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes from it."""
    return copies_by_document(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


@reads("doc_id", "text", "source")
def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it had."""
    copies = copies_by_document(docs).where("copies > 0").groupBy("unit").agg(F.collect_list("copies").alias("_copies"))
    unit = F.xxhash64("doc_id", "text", "source")
    numbered = docs.withColumn("_unit", unit).withColumn("_nth", F.row_number().over(Window.partitionBy("_unit").orderBy("_unit")))
    times = F.coalesce(F.get("_copies", F.col("_nth") - 1), F.lit(0))
    taken = numbered.join(copies, F.col("_unit") == F.col("unit")).where(times > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), times.cast("int")))).select(docs.columns)
