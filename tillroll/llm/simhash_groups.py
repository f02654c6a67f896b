"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through an embedding: each is cut into 32 segments of two bits, and a
segment is described by how many of its bits are set. The Manhattan distance between two such vectors
of counts is never more than the number of differing bits, so it never rules out a pair that belongs
together. The range join runs on a grid: the segments form blocks, and vectors within a distance of
three agree exactly in all blocks but three, whichever these are. A cell of the grid is therefore the
counts in all blocks but three. Fingerprints that share a cell are narrowed down by their Manhattan
distance and then compared exactly. More blocks make finer cells, but more of them for each fingerprint; their
number grows with the number of fingerprints.

Copies never meet in pairs: equal texts have equal fingerprints, which are one node, and a cell gives
only the links that hold its near fingerprints together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import reads
from tillroll.llm.workers import tidy
from tillroll.operators.graph import connected_components
from tillroll.session import saved, ship_package

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
SEGMENTS = 32
# Blocks that the segments may form, and how many comparisons cost as much as one more row in the join.
BLOCKS, ROW_COST = range(6, 13), 50
# Fingerprints of one cell that one task compares; larger cells are compared block by block.
CELL_BLOCK = 20_000

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 hashes have it. Repeated shingles count as
    often as they occur, and a text of fewer words is one shingle.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Replace ``text``, the last column, by ``bits``: the fingerprint of each document's whole text."""
    ship_package(docs.sparkSession)
    names = [*docs.columns[:-1], "bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            bits = [fingerprint(t.as_py()) for t in texts]
            yield pa.RecordBatch.from_arrays([*others, pa.array(bits, pa.int64())], names=names)

    return docs.mapInArrow(tidy(run), docs.drop("text").withColumn("bits", F.lit(0).cast("long")).schema)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def blocks_for(n: int) -> int:
    """The number of blocks that makes the join of ``n`` fingerprints cheapest.

    Two evenly spread fingerprints agree in the count of a segment three times out of eight.
    """

    def cost(blocks: int) -> float:
        shared = n * (3 / 8) ** (SEGMENTS * (blocks - MAX_BITS) / blocks)
        return comb(blocks, MAX_BITS) * (ROW_COST + shared)

    return min(BLOCKS, key=cost)


def grid_cells(bits: Column, n_blocks: int = BLOCKS[0]) -> Column:
    """The cells of the grid that a fingerprint lies in, one for each choice of all blocks but MAX_BITS."""
    odd = F.lit(0x5555555555555555)
    low, high = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    edges = [2 * (SEGMENTS * i // n_blocks) for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = F.array(*(F.lit(_signed(sum(chosen))) for chosen in combinations(blocks, n_blocks - MAX_BITS)))
    return F.transform(masks, lambda mask: F.xxhash64(mask, counts.bitwiseAND(mask)))


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The number of bits set in each segment, written as that many ones at the segment's low end.

    The Manhattan distance between two vectors of counts is then the number of bits in which these differ.
    """
    odd = np.uint64(0x5555555555555555)
    low, high = bits & odd, (bits >> np.uint64(1)) & odd
    return low | high | ((low & high) << np.uint64(1))


def near_links(values: np.ndarray) -> list[tuple[int, int]]:
    """Pairs within MAX_BITS that connect all fingerprints that such pairs connect, and no more."""
    links = []
    values = np.unique(values)
    counts = segment_counts(values)
    while len(values) > 1:
        frontier = [(values[0], counts[0])]
        values, counts = values[1:], counts[1:]
        while frontier and len(values):
            value, count = frontier.pop()
            near = np.flatnonzero(np.bitwise_count(counts ^ count) <= MAX_BITS)
            near = near[np.bitwise_count(values[near] ^ value) <= MAX_BITS]
            if len(near):
                links += [(int(value), int(other)) for other in values[near]]
                frontier += zip(values[near], counts[near])
                values, counts = np.delete(values, near), np.delete(counts, near)
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows; groups come one after the other and may span batches."""
    held_key, held = None, []

    def packed(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["src", "dst"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        bits = batch.column(3).to_numpy().view(np.uint64)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        links = []
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            key = tuple(keys[start])
            if key != held_key:
                if held:
                    links += near_links(np.concatenate(held))
                held_key, held = key, []
            held.append(bits[start:end])
        yield packed(links)
    if held:
        yield packed(near_links(np.concatenate(held)))


def fingerprint_links(bits: DataFrame, n: int) -> DataFrame:
    """(src, dst): links that connect all fingerprints within MAX_BITS of each other, directly or not.

    ``n`` is about how many fingerprints there are; it sets how fine the grid is, not what is found.
    """
    cells = bits.select("bits", F.explode(grid_cells(F.col("bits"), blocks_for(n))).alias("cell"))
    crowded = saved(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "crowded-cells")
    blocks = F.ceil(F.col("n") / CELL_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    members = cells.join(crowded, "cell").select("cell", F.explode(pairs).alias("pair"), "bits")
    members = members.select("cell", "pair.a", "pair.b", "bits").repartition("cell", "a", "b")
    return members.sortWithinPartitions("cell", "a", "b").mapInArrow(tidy(_links), "src bigint, dst bigint")


def _components(marked: DataFrame) -> DataFrame:
    """(bits, first, component): the group of each fingerprint, and the least doc_id that has the fingerprint."""
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    links = saved(fingerprint_links(distinct.select("bits"), marked.count()), "fingerprint-links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    groups = connected_components(linked, links)
    return distinct.join(groups, distinct["bits"] == groups["id"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in at most MAX_BITS bits, directly or by a chain.

    ``docs`` needs doc_id and text. Returns one row for each row: doc_id, fingerprint (16 hex digits)
    and component_id, the least doc_id of the group. A null or empty text has fingerprint zero and is
    linked like any other. Repeated rows give repeated rows of one group; rows without a doc_id get a
    group like others, whose component_id is null only if no member has an id.
    """
    marked = saved(fingerprints(docs.select(F.col("doc_id").cast("long"), "text")), "fingerprints")
    member = _components(marked)
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


@reads("doc_id", "text")
def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: one with the least doc_id.

    All columns stay. Rows are told apart by doc_id and text, so documents without an id, or with an id
    that others have too, are kept or left out like any other.
    """
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    marked = saved(fingerprints(docs.select(F.col("doc_id").cast("long"), digest.alias("digest"), "text")), "fingerprints")
    # Rows with the same id and text have the same fingerprint, so they are in one group.
    rows = marked.groupBy("doc_id", "digest", "bits").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "n"))
    kept = rows.join(_components(marked), "bits").groupBy("component").agg(first.alias("row"))
    kept = kept.select(F.col("row.doc_id").alias("_kept"), F.col("row.digest").alias("_text"), F.col("row.n").alias("_rows"))
    named = docs.withColumn("_digest", digest).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_digest") == F.col("_text")))
    single = named.where("_rows = 1").select(docs.columns)
    return single.unionByName(named.where("_rows > 1").dropDuplicates(["doc_id", "_digest"]).select(docs.columns))
