"""Removal of long passages that occur more than once in a corpus, by seed and extend.

Seeds are winnowed: among the short word groups of every passage-long window the one with the least
hash is its anchor, so equal windows always have equal anchors, and only about one word in fifteen is
one. The windows that chose one anchor follow each other and form a run. Documents are joined on
anchors that occur more than once. Where whole runs are equal, that settles all their windows at once.
Elsewhere the match is extended from the anchor to the left and the right, as far as any other
occurrence agrees over the full length, and the overlapping matches together are the maximal repeat.

An anchor's occurrences are counted and compared through hashes, never pair by pair, so the work stays
in proportion to the text however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_batches
from tillroll.llm.columns import reads
from tillroll.llm.workers import tidy
from tillroll.session import saved, ship_package

PASSAGE_WORDS = 35
ANCHOR_WORDS = 8
# Low bits of a word group's hash that give way to its position, so that of equal ones the last wins.
POSITION_BITS = 28

_KEY = "_document"
_RUNS = "anchor bigint, span bigint, document bigint, start int, windows int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = text_batches.words(data, offsets)
    return text_batches.hashed(data, starts, ends), first


def anchored_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: (text, first window, windows, anchor hash, run hash)."""
    bounds = np.repeat(first[1:], np.diff(first))
    windows = np.flatnonzero(np.arange(len(words)) + PASSAGE_WORDS <= bounds)
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    groups = text_batches.hashed(words, at, at + ANCHOR_WORDS)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = sliding_minimum((groups & ~low) | (low - at.astype(np.uint64)), PASSAGE_WORDS - ANCHOR_WORDS + 1)
    anchors = (low - (least[windows] & low)).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(windows) > 1)
    begins = np.flatnonzero(new)
    count = np.diff(np.append(begins, len(windows)))
    start, anchor = windows[begins], anchors[begins]
    run = text_batches.hashed(words, start, start + count - 1 + PASSAGE_WORDS)
    run = text_batches.mixed(run + (anchor - start).astype(np.uint64))
    text = np.searchsorted(first, start, "right") - 1
    return text, start - first[text], count, groups[anchor], run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_batches.slices(batch):
            text, start, count, anchor, run = anchored_runs(*word_hashes(data, offsets))
            documents = rows.column(rows.schema.get_field_index(_KEY)).to_numpy()
            columns = [anchor.view(np.int64), run.view(np.int64), documents[text], start.astype(np.int32), count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "span", "document", "start", "windows"])


def _listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, windows) of the runs that a column lists for each row."""
    lists = batch.column(batch.schema.get_field_index(name))
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    runs = lists.flatten()
    return rows, runs.field("start").to_numpy(zero_copy_only=False), runs.field("windows").to_numpy(zero_copy_only=False)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every window of the listed runs."""
    for batch in batches:
        for rows, data, offsets in text_batches.slices(batch):
            words, first = word_hashes(data, offsets)
            row, start, count = _listed(rows, "runs")
            each = np.repeat(np.arange(len(row)), count)
            begin = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            at = first[row[each]] + begin
            documents = rows.column(rows.schema.get_field_index(_KEY)).to_numpy()
            columns = [text_batches.hashed(words, at, at + PASSAGE_WORDS).view(np.int64), documents[row[each]], begin.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["passage", "document", "start"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(document, start, windows): stretches of passage-long windows whose words occur elsewhere too.

    ``docs`` has the key column and text. Equal texts with equal ids share a key. Texts are joined here
    with all their columns, so that the caller can join them again without another shuffle.
    """
    runs = docs.select(_KEY, "text").mapInArrow(tidy(_runs), _RUNS)
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("span") != F.max("span")).alias("open"))
    anchors = saved(anchors.where("n > 1").drop("n"), "anchors")  # read anew, so that a hot anchor's join can be split
    shared = saved(runs.join(anchors, "anchor"), "shared-anchors")
    kinds = shared.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"), F.max("open").alias("open"), F.min(F.struct("document", "start", "windows")).alias("one")
    )
    open_ends = (
        kinds.where("open")
        .groupBy(F.col("one.document").alias("document"))
        .agg(F.collect_list(F.struct("one.start", "one.windows")).alias("runs"))
    )
    extended = docs.join(open_ends, docs[_KEY] == open_ends["document"]).drop("document")
    extended = extended.mapInArrow(tidy(_windows), "passage bigint, document bigint, start int")
    found = extended.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("passage")
    matched = extended.join(found, "passage").select("document", "start", F.lit(1).alias("windows"))
    equal = shared.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    return equal.select("document", "start", "windows").unionByName(matched)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by PASSAGE_WORDS words in a row that also stand anywhere else.

    All occurrences go, also within one document; windows are judged on the texts as they came. Adds
    n_words, n_removed and kept (the remaining words, joined by single spaces) in place of columns of
    the same names. A null or empty text has no words. All rows stay, and repeated rows count as
    occurrences of each other.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "kept")
    keyed = docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))
    ranges = repeated_windows(keyed).groupBy(F.col("document").alias("_of")).agg(
        F.collect_list(F.struct("start", "windows")).alias("_repeats")
    )
    joined = keyed.join(ranges, keyed[_KEY] == ranges["_of"], "left").drop(_KEY, "_of")
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, count = _listed(batch, "_repeats")
            where = np.searchsorted(row, np.arange(batch.num_rows + 1))
            totals, removed, kept = [], [], []
            for i, text in enumerate(batch.column(batch.schema.get_field_index("text"))):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if where[i] < where[i + 1]:
                    edges = np.zeros(len(words) + 1, np.int64)
                    begin = start[where[i] : where[i + 1]]
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + count[where[i] : where[i + 1]] - 1 + PASSAGE_WORDS, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*names, "n_words", "n_removed", "kept"],
            )

    return joined.mapInArrow(tidy(run), T.StructType([*docs.schema.fields, *added]))


def kept_digests(docs: DataFrame) -> DataFrame:
    """How many words each document has and loses, and a digest of what stays."""
    kept = remove_repeated_passages(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


@reads("doc_id", "text", "n_chars")
def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The same documents, with the text of those that hold a repeated passage cut down to the rest."""
    kept = remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    columns = {"text": F.when(changed, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length("kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(columns).select(docs.columns)
