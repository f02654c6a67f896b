"""Near-duplicate documents by the word shingles they share, found with MinHash bands and odd sketches.

A document is the set of its five-word shingles. MinHash samples of the set serve twice. Bands of them say
which documents may be alike: those that agree in one band. And all of them, folded into a bitmap in which
each sample flips one bit, form an odd sketch: what two sets have in common flips the same bits, so the
bits in which two sketches differ tell how many samples differ, most precisely where these are few.

Work goes from cheap to exact. Equal sets are one node. Within a band, sketches link the nodes that may be
similar enough. The groups so linked are compared in full, shingle by shingle, and only that decides. Neither
step lists all pairs: each follows links from node to node and drops a node once it is reached. A large group is
compared block by block, so that no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text_batches
from tillroll.operators.graph import connected_components
from tillroll.session import saved, ship_package

SHINGLE_WORDS = 5
# Least similarity of linked documents: shared shingles as a percentage of all that either has.
LEAST_SHARED = 85
# 24 bands of 5 samples: documents of the least similarity meet in none of them once in a million times.
BANDS, BAND_SAMPLES = 24, 5
SAMPLES = 240
SKETCH_BITS = 1024
# Sketches of sets of the least similarity differ in 67 bits on average, and in more than this once in 3 million times.
MOST_BITS = 115
# Sketches of one band, and bytes of shingles of one group, that make up a block.
BAND_BLOCK = 20_000
SET_BLOCK = 16 << 20

LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_random = np.random.default_rng(11)
_FLIP = _random.integers(0, 1 << 63, SAMPLES, np.uint64)
_SPREAD = _random.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the shingles of all texts, repeats included; text i has those from first[i] to first[i + 1]."""
    data = LOWER[data]
    starts, ends, first = text_batches.words(data, offsets)
    words = text_batches.hashed(data, starts, ends)
    size = np.diff(first)
    made = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    last = np.repeat(first[1:], made)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = at + i < last
        word = words[np.minimum(at + i, len(words) - 1)]
        hashes = np.where(inside, text_batches.mixed(hashes * _STEP + word), hashes)
    return hashes, begin


def samples(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples, one row for each text; all texts must have a shingle."""
    found = np.empty((SAMPLES, len(first) - 1), np.uint64)
    for i in range(SAMPLES):
        found[i] = np.minimum.reduceat((hashes ^ _FLIP[i]) * _SPREAD[i], first[:-1])
    return found.T


def bands(found: np.ndarray) -> np.ndarray:
    """One key for each band of samples."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for i in range(BAND_SAMPLES):
        keys = text_batches.mixed(keys * _STEP + found[:, i : BANDS * BAND_SAMPLES : BAND_SAMPLES])
    return keys


def odd_sketch(found: np.ndarray) -> np.ndarray:
    """Bitmaps in which every sample flips one bit, as 64-bit words."""
    place = text_batches.mixed(found + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    place = place.astype(np.int64) + np.arange(len(found))[:, None] * SKETCH_BITS
    odd = np.bincount(place.ravel(), minlength=len(found) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(len(found), -1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_batches.slices(batch):
            hashes, first = shingles(data, offsets)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
            filled = np.flatnonzero(np.diff(first))
            keys, sketches = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
            if len(filled):
                found = samples(hashes, np.append(first[:-1][filled], len(hashes)))
                keys[filled], sketches[filled] = bands(found), odd_sketch(found)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0), rows.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "sketch"],
            )


SIGNATURES = "doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch binary"


def _reached(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects: near(i, others) says which of the others i is linked with."""
    links, left = [], np.arange(count)
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            found = near(node, left)
            links += [(node, other) for other in left[found]]
            frontier += left[found].tolist()
            left = left[~found]
    return links


def _alike(sketches: np.ndarray, node: int, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches[others] ^ sketches[node]).sum(axis=1) <= MOST_BITS


def similar_sketches(ids: np.ndarray, rows: pa.RecordBatch) -> list[tuple[int, int]]:
    """Links between sketches that differ in few bits."""
    sketches = _matrix(rows)
    return _reached(len(ids), lambda node, others: _alike(sketches, node, others))


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(rows.num_rows, -1)


def similar_sets(ids: np.ndarray, rows: pa.RecordBatch) -> list[tuple[int, int]]:
    """Links between sets that share at least LEAST_SHARED percent of their shingles, compared in full."""
    sketches = _matrix(rows)
    sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    edges = np.concatenate([[0], np.cumsum(size)])
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(known), bool)

    def near(node: int, others: np.ndarray) -> np.ndarray:
        found = _alike(sketches, node, others)
        own = codes[edges[node] : edges[node + 1]]
        marked[own] = True
        for i in np.flatnonzero(found):
            other = others[i]
            shared = np.count_nonzero(marked[codes[edges[other] : edges[other + 1]]])
            found[i] = 100 * shared >= LEAST_SHARED * (size[node] + size[other] - shared)
        marked[own] = False
        return found

    return _reached(len(ids), near)


def _links_within(members: DataFrame, compare: Callable) -> DataFrame:
    """(src, dst): links that ``compare`` finds within each group of ``members``.

    ``members`` has group, blocks (how many the group is dealt into), id and what ``compare`` needs. Each two blocks of a group meet
    in one place, and places are worked through one after the other.
    """
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks").cast("int") - 1),
        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    places = members.withColumn("pair", F.explode(pairs)).withColumn("place", F.struct("group", "pair")).drop("group", "pair", "blocks")
    places = places.withColumn("place", F.xxhash64("place.group", "place.pair.a", "place.pair.b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        place = None

        def links() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()
            if rows and rows[0].num_rows > 1:
                ids = rows[0].column("id").to_numpy()
                found = np.array(compare(ids, rows[0]), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["src", "dst"])

        for batch in batches:
            keys = batch.column("place").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[start] != place:
                    if held:
                        yield from links()
                    place, held = keys[start], []
                held.append(batch.slice(start, end - start))
        if held:
            yield from links()

    placed = places.repartition("place").sortWithinPartitions("place")
    return placed.mapInArrow(run, "src bigint, dst bigint")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its set of shingles."""
    for batch in batches:
        for rows, data, offsets in text_batches.slices(batch):
            hashes, first = shingles(data, offsets)
            sets = pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sets], names=[*rows.schema.names[:-1], "shingles"])


def _groups(links: DataFrame) -> DataFrame:
    """(id, component) of all linked nodes."""
    return connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")), links)


def similar_document_groups(docs: DataFrame) -> DataFrame:
    """Group documents that share at least LEAST_SHARED percent of their shingles, directly or by a chain.

    ``docs`` needs doc_id and text; other columns don't matter. Returns one row for each row: doc_id, n_shingles
    (the size of its set), component_id (the least doc_id of its group) and kept, true for the document
    that gives the group its id. Case of A to Z and white space make no difference. A text of fewer than five
    words is one shingle; a null or empty text has none and is alone. Repeated rows give repeated rows; in
    a group without any doc_id, component_id is null and nothing is kept.
    """
    ship_package(docs.sparkSession)
    text_key = F.coalesce(F.xxhash64("text"), F.lit(0))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key"), "text")
    marked = saved(texts.mapInArrow(_signatures, SIGNATURES), "shingle-signatures")
    nodes = marked.where("n_shingles > 0").dropDuplicates(["set_id"]).withColumn("id", F.monotonically_increasing_id())
    nodes = saved(nodes, "shingle-sets")

    keys = nodes.select("id", F.explode("bands").alias("group"))
    crowded = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = crowded.select("group", F.ceil(F.col("n") / BAND_BLOCK).alias("blocks"))
    in_bands = saved(keys.join(crowded, "group"), "crowded-bands").join(nodes.select("id", "sketch"), "id")
    maybe = saved(_links_within(in_bands, similar_sketches).distinct(), "sketch-links")

    candidates = _groups(maybe).join(nodes.select("id", "doc_id", "text_key", "n_shingles", "sketch"), "id")
    candidates = saved(candidates.withColumnRenamed("component", "group"), "similar-sketches")
    blocks = F.ceil(F.sum("n_shingles") * 8 / SET_BLOCK).alias("blocks")
    candidates = candidates.join(candidates.groupBy("group").agg(blocks), "group")
    read_again = candidates.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"}).join(
        texts, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    )
    read_again = read_again.select("group", "blocks", "id", "sketch", "text")
    sets = read_again.mapInArrow(_full_sets, "group bigint, blocks bigint, id bigint, sketch binary, shingles binary")
    links = saved(_links_within(sets, similar_sets), "shingle-links")

    member = marked.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    member = member.join(nodes.select("set_id", "id"), "set_id").join(_groups(links), "id", "left")
    member = member.withColumn("component", F.coalesce("component", "id"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(least, "component").select("set_id", "component_id")
    alone: Column = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    found = marked.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").withColumn("component_id", alone)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id", kept)
