"""Hard negatives for contrastive training: near vectors of another label, found in blocks along a Hilbert curve.

Vectors are stored in Parquet in the order of a Hilbert curve, label by label, so that each block of them fills
a small box. A zone map holds the box: the least and greatest value in each dimension. Interval arithmetic turns
a box into bounds on the inner product of an anchor with everything inside. An anchor then reads only the shelves,
runs of blocks, that can hold a score within one of its windows and that other boxes don't already outdo.

Vectors stay where they are: anchors travel to the shelves that they read. Shelves and pages of zone maps have a
fixed size, and anchors are answered in small batches, so memory doesn't grow with the table. Scores are exact
integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import number_rows
from tillroll.session import saved, ship_package

# Vectors of a block, blocks of a shelf, and zone maps of a page.
BLOCK_ROWS = 512
SHELF_BLOCKS = 8
PAGE_ZONES = 2048
# Anchors that are compared with a shelf or a page at once.
ANCHOR_ROWS = 128
# The curve runs through the dimensions with the greatest variance, cut into 2**CURVE_BITS steps each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# Scores beyond this can't be computed and compared exactly.
GREATEST_SCORE = 1 << 53
NO_SCORE = np.iinfo(np.int64).min

ROWS = "place bigint, asks boolean, row bigint, vec_id bigint, label bigint, size bigint, vector binary, windows binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of points with integer coordinates below 2**bits along the Hilbert curve through their grid."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level) & 1
    return key


def _vectors(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with the same number of values, and these as a matrix."""
    lengths = pc.binary_length(rows.column("vector")).to_numpy() // 4
    for length in np.unique(lengths):
        same = rows.filter(pa.array(lengths == length))
        values = np.frombuffer(b"".join(same.column("vector").to_pylist()), np.int32)
        yield same, values.reshape(same.num_rows, length)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all columns of ``b``, as exact integers."""
    greatest = [float(np.abs(m).max()) if m.size else 0.0 for m in (a, b)]
    if a.shape[1] * greatest[0] * greatest[1] >= GREATEST_SCORE:
        raise ValueError("vectors are too long or their values too large for exact scores")
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)


def _ordered(vectors: DataFrame) -> DataFrame:
    """Vectors along the curve, with the shelf and block that each stands in."""
    spread = vectors.select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.var_pop("value").alias("variance")
    )
    chosen = spread.orderBy(F.desc("variance"), "at").limit(CURVE_DIMENSIONS).collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch.column("values").flatten().to_numpy(), np.cumsum(pc.list_value_length(batch.column("values")))
            if len(values) and np.abs(values).max() > np.iinfo(np.int32).max:
                raise ValueError("values of vectors are too large for exact scores")
            starts = np.concatenate([[0], ends]).astype(np.int32)
            points = np.zeros((batch.num_rows, max(1, len(chosen))), np.int64)
            for i, c in enumerate(chosen):
                long_enough = np.diff(starts) > c["at"]
                value = values[starts[:-1][long_enough] + c["at"]].astype(np.float64)
                points[long_enough, i] = (value - c["low"]) * ((1 << CURVE_BITS) - 1) / max(1, c["high"] - c["low"])
            data = [None, pa.py_buffer(starts * 4), pa.py_buffer(values.astype(np.int32))]
            vector = pa.Array.from_buffers(pa.binary(), batch.num_rows, data)
            curve = pa.array(hilbert_keys(points, CURVE_BITS))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), vector, curve], names=["vec_id", "label", "vector", "curve"])

    order = [F.octet_length("vector"), F.col("label"), F.col("curve"), F.col("vec_id")]
    placed = vectors.mapInArrow(run, "vec_id bigint, label bigint, vector binary, curve bigint")
    return saved(number_rows(placed, order, "row", "long").drop("curve"), "vectors-by-curve")


def _zones(vectors: DataFrame) -> DataFrame:
    """The zone map of each block: for each label in it, the number of vectors and their box."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zones = []
            for rows, matrix in _vectors(batch):
                block, label = rows.column("row").to_numpy() // BLOCK_ROWS, rows.column("label").to_numpy()
                cuts = np.flatnonzero((block[1:] != block[:-1]) | (label[1:] != label[:-1])) + 1
                for start, end in zip([0, *cuts], [*cuts, len(block)]):
                    box = np.concatenate([matrix[start:end].min(axis=0), matrix[start:end].max(axis=0)])
                    zones.append((int(block[start]) // SHELF_BLOCKS, int(label[start]), int(end - start), box.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = list(zip(*zones)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shelf", "label", "size", "vector"])

    zones = vectors.mapInArrow(run, "shelf bigint, label bigint, size bigint, vector binary")
    return saved(zones, "zone-maps")


def _meeting(kept: DataFrame, asking: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """Answer rows that ask at a place from the rows kept there: answer(kept rows, asking rows)."""
    rows = kept.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    rows = rows.to(_struct(kept.sparkSession, ROWS)).repartition("place").sortWithinPartitions("place", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            places, asks = batch.column("place").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((places[1:] != places[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(places)]):
                if start == end:
                    continue
                if places[start] != place:
                    place, held = places[start], []
                if not asks[start]:
                    held += _vectors(batch.slice(start, end - start))
                    continue
                for at in range(start, end, ANCHOR_ROWS):
                    for anchors, matrix in _vectors(batch.slice(at, min(ANCHOR_ROWS, end - at))):
                        yield from answer(held, anchors, matrix)

    return rows.mapInArrow(run, schema)


def _struct(spark, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _windows(anchors: pa.RecordBatch) -> np.ndarray:
    """The windows of anchors: (anchor, window, least and greatest score)."""
    return np.frombuffer(b"".join(anchors.column("windows").to_pylist()), np.int64).reshape(anchors.num_rows, -1, 2)


def _directed(same_label: bool, count: int) -> Callable:
    """Send anchors to the shelves that may hold one of their ``count`` best scores in a window."""

    def answer(held: list, anchors: pa.RecordBatch, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        held = [(rows, boxes) for rows, boxes in held if boxes.shape[1] == 2 * matrix.shape[1]]
        if not held:
            return
        boxes = np.concatenate([b for _, b in held])
        shelf, label, size = (np.concatenate([r.column(c).to_numpy() for r, _ in held]) for c in ("row", "label", "size"))
        low, high = boxes[:, : matrix.shape[1]].T, boxes[:, matrix.shape[1] :].T
        up, down = np.maximum(matrix, 0), np.minimum(matrix, 0)
        least, most = _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)
        fits = (label == anchors.column("label").to_numpy()[:, None]) == same_label
        order = np.argsort(-least, axis=1)
        needed = np.zeros(fits.shape, bool)
        for floor, ceiling in _windows(anchors).transpose(1, 2, 0)[:, :, :, None]:
            inside = fits & (least >= floor) & (most <= ceiling)
            # An anchor may be in a box itself, hence one more than asked for.
            sure = np.cumsum(np.take_along_axis(np.where(inside, size, 0), order, 1), axis=1) > count
            enough = np.take_along_axis(np.take_along_axis(least, order, 1), sure.argmax(axis=1)[:, None], 1)
            floor = np.where(sure.any(axis=1)[:, None], np.maximum(floor, enough), floor)
            needed |= fits & (most >= floor) & (least <= ceiling) & (floor <= ceiling)
        anchor, zone = np.nonzero(needed)
        visits = np.unique(np.stack([anchor, shelf[zone]]), axis=1)
        rows = anchors.take(pa.array(visits[0]))
        yield rows.set_column(0, "place", pa.array(visits[1]))

    return answer


def _best(same_label: bool, count: int) -> Callable:
    """The ``count`` best scores on a shelf for each window of each anchor."""

    def answer(held: list, anchors: pa.RecordBatch, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        held = [(rows, vectors) for rows, vectors in held if vectors.shape[1] == matrix.shape[1]]
        if not held:
            return
        ids, label = (np.concatenate([r.column(c).to_numpy() for r, _ in held]) for c in ("vec_id", "label"))
        order = np.argsort(ids, kind="stable")  # the first of equal scores is then the one with the least id
        ids, label = ids[order], label[order]
        scores = _products(matrix, np.concatenate([v for _, v in held])[order].T)
        own, row = anchors.column("vec_id").to_numpy(), anchors.column("row").to_numpy()
        fits = ((label == anchors.column("label").to_numpy()[:, None]) == same_label) & (ids != own[:, None])
        for window, (floor, ceiling) in enumerate(_windows(anchors).transpose(1, 2, 0)[:, :, :, None]):
            left = np.where(fits & (scores >= floor) & (scores <= ceiling), scores, NO_SCORE)
            for _ in range(min(count, len(ids))):
                best = left.argmax(axis=1)
                score = left[np.arange(len(own)), best]
                found = score != NO_SCORE
                if not found.any():
                    break
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (row[found], np.full(found.sum(), window), ids[best][found], score[found])],
                    names=["row", "window", "found_id", "score"],
                )
                left[np.arange(len(own)), best] = NO_SCORE

    return answer


def _search(vectors: DataFrame, zones: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(row, window, found_id, score, rank): the best vectors in each window of each anchor."""
    pages = max(1, -(-zones.count() // PAGE_ZONES))
    page = F.pmod(F.xxhash64("shelf", "label", "vector"), F.lit(pages))
    kept = zones.select(page.alias("place"), F.col("shelf").alias("row"), "label", "size", "vector")
    asking = anchors.withColumn("place", F.explode(F.expr(f"sequence(0L, {pages - 1}L)")))
    directed = _meeting(kept, asking, _directed(same_label, count), ROWS).drop("asks", "size")
    directed = directed.dropDuplicates(["place", "row"]) if pages > 1 else directed
    shelf = F.floor(F.col("row") / (BLOCK_ROWS * SHELF_BLOCKS))
    found = _meeting(
        vectors.select(shelf.alias("place"), "row", "vec_id", "label", "vector"), directed, _best(same_label, count),
        "row bigint, window bigint, found_id bigint, score bigint",
    )
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Find hard negatives for each anchor and each of its nearest vectors of the same label.

    ``embeddings`` needs vec_id, embedding and label; ``is_anchor`` is a condition on them. Components become the
    integers floor(scale * x), and a score is an inner product of these. An anchor's positives are the
    ``positives`` best rows of its label; the negatives of a positive are the best ``negatives`` rows of other labels
    that score ``least`` to ``most`` percent of what the positive does. Equal scores go by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows without
    vec_id, label or vector, or with a null or non-finite component, take no part; vectors of different lengths never meet.
    Rows that share the anchor's vec_id are never its positives or negatives; other repeated rows count each by itself.
    Scores of 2**53 or more are an error.
    """
    ship_package(embeddings.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    vectors = _ordered(usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("values")))
    zones = _zones(vectors)
    chosen = embeddings.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    anchors = vectors.join(chosen, "vec_id", "left_semi")

    everything = np.array([-GREATEST_SCORE, GREATEST_SCORE], np.int64).tobytes()
    near = saved(_search(vectors, zones, anchors.withColumn("windows", F.lit(everything)), True, positives), "positives")
    asking = anchors.select("row", "vec_id", "label", "vector").join(_score_windows(near, positives, least, most), "row")
    found = _search(vectors, zones, asking, False, negatives)
    found = found.select("row", F.col("window").alias("positive"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    given = near.select("row", (F.col("rank") - 1).alias("positive"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.join(given, ["row", "positive"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _score_windows(near: DataFrame, positives: int, least: int, most: int) -> DataFrame:
    """(row, windows): for each positive of an anchor, best first, the scores that its negatives may have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = []
            for found in batch.column("scores").to_pylist():
                score = np.array(found, np.int64)
                window = np.tile(np.array([1, 0], np.int64), (positives, 1))  # nothing lies between 1 and 0
                window[: len(score)] = np.stack([-(-least * score // 100), most * score // 100], axis=1)
                windows.append(window.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(windows, pa.binary())], names=["row", "windows"])

    scores = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    return scores.mapInArrow(run, "row bigint, windows binary")
