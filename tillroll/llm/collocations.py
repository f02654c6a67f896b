"""Phrases whose words stand together more often than apart, by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, again and again. Words are counted from the
first scan on. A longer phrase joins the scans as soon as both phrases of one word less that it holds
have proven frequent, without waiting for the end of a pass, and leaves them when it has been counted in
every shard once. After one cycle all words are settled, after two all pairs at the latest, and so on.

A phrase that occurs ``least`` times in all shards occurs at least ``least / SHARDS`` times in one of them.
That share is what a scan asks for, so scans need not be added up: all they leave behind is a filter of
fixed size, which knows every frequent phrase and a few others. One last scan counts the phrases that
the filter leaves, and the longest ones, word for word: counts are exact whatever the filter lets through.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import text_batches
from tillroll.llm.workers import tidy
from tillroll.session import fresh_folder, saved, ship_package

LONGEST = 4
SHARDS = 3
# Bits of the filter of frequent phrases, a power of two: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26
# Keys that a task gathers before it adds them up.
BUFFER_KEYS = 1 << 22
NO_LANGUAGE = "und"

LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[*b" \t"]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PhraseFilter:
    """The phrases found frequent so far, as two bits for each 64-bit key; bits are only ever added."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = np.zeros(FILTER_BITS // 64, np.uint64) if words is None else words

    def __getstate__(self) -> bytes:
        return zlib.compress(self.words.tobytes(), 1)  # it travels with every scan, and few bits are set

    def __setstate__(self, packed: bytes) -> None:
        self.words = np.frombuffer(zlib.decompress(packed), np.uint64)

    def _has(self, places: np.ndarray) -> np.ndarray:
        places = places % np.uint64(FILTER_BITS)
        return (self.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) != 0

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self._has(keys) & self._has(keys >> np.uint64(32))

    def with_keys(self, keys: DataFrame) -> PhraseFilter:
        """The filter with a table of keys added; Spark brings them down to at most one row for each word."""
        place = F.explode(F.array(*(F.pmod(k, F.lit(FILTER_BITS)) for k in ("key", F.shiftrightunsigned("key", 32)))))
        bits = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        found = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        words = self.words.copy()
        words[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return PhraseFilter(words)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Runs of whole pieces: (lower-case bytes, where texts start, their languages).

    Phrases never reach over the end of a piece, so that a very long text can be worked through in parts.
    """
    for rows, data, offsets in text_batches.slices(batch):
        data, languages = LOWER[data], rows.column(0).to_pylist()
        at = 0
        while len(data) - at > 2 * text_batches.SLICE_BYTES:
            ends = np.flatnonzero(ENDS_PIECE[data[at + text_batches.SLICE_BYTES :]])
            if not len(ends):
                break
            end = at + text_batches.SLICE_BYTES + int(ends[0]) + 1
            yield data[at:end], np.array([0, end - at]), languages
            at = end
        yield data[at:], np.maximum(offsets - at, 0), languages


def _words(data: np.ndarray, offsets: np.ndarray, languages: list[str]):
    """(starts, ends, keys, together): the words, their keys, and whether each stands in one piece with the next."""
    starts, ends = text_batches.spans(IN_WORD[data], offsets)
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[starts] if len(starts) else np.zeros(0, np.int32)
    text = np.searchsorted(offsets, starts, "right") - 1
    seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in languages], np.uint64)
    keys = text_batches.mixed(text_batches.hashed(data, starts, ends) ^ seeds[text])
    return starts, ends, keys, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])


def _longer(keys: np.ndarray, words: np.ndarray, together: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the phrases of ``size`` words at every place, and which places hold one."""
    n = max(0, len(words) - size + 1)
    fits = np.ones(n, bool)
    for i in range(size - 1):
        fits &= together[i : i + n]
    return text_batches.mixed(keys[:n] * _STEP + words[size - 1 :]), fits


def _scan(now: PhraseFilter, cycle_ago: PhraseFilter | None) -> Callable:
    """Count, within a shard, what has joined the scans since the shard was last scanned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def added_up() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for batch in batches:
            for data, offsets, languages in _pieces(batch):
                _, _, words, together = _words(data, offsets, languages)
                if cycle_ago is None:
                    held.append(words)
                keys = words
                for length in range(2, LONGEST):
                    known = now.has(keys)
                    before = cycle_ago.has(keys) if cycle_ago else np.zeros(len(keys), bool)
                    keys, fits = _longer(keys, words, together, length)
                    fits &= known[:-1][: len(fits)] & known[1:][: len(fits)]
                    fits &= ~(before[:-1][: len(fits)] & before[1:][: len(fits)])
                    held.append(keys[fits])
                if sum(map(len, held)) > BUFFER_KEYS:
                    yield added_up()
                    held = []
        if held:
            yield added_up()

    return run


def _named(found: PhraseFilter) -> Callable:
    """Count the phrases in the filter, spelled out; the phrase of no words stands for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, languages in _pieces(batch):
                starts, ends, words, together = _words(data, offsets, languages)
                text, body = np.searchsorted(offsets, starts, "right") - 1, data.tobytes()
                totals = np.diff(np.searchsorted(starts, offsets))
                texts, sizes, spelled, counts = [np.arange(len(totals))], [np.zeros(len(totals), int)], [b""] * len(totals), [totals]
                keys, known = words, np.ones(len(words), bool)
                for length in range(1, LONGEST + 1):
                    if length > 1:
                        keys, fits = _longer(keys, words, together, length)
                        known = fits & known[:-1][: len(fits)] & known[1:][: len(fits)]
                    if length < LONGEST:
                        known = known & found.has(keys)
                    at = np.flatnonzero(known)
                    _, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[first]
                    texts.append(text[at])
                    sizes.append(np.full(len(at), length))
                    counts.append(times)
                    spelled += [body[a:b] for a, b in zip(starts[at].tolist(), ends[at + length - 1].tolist())]
                if b"  " in body or b"\t" in body:
                    spelled = [b" ".join(filter(None, p.replace(b"\t", b" ").split(b" "))) if b"\t" in p or b"  " in p else p for p in spelled]
                columns = [
                    pa.array(languages, pa.string()).take(pa.array(np.concatenate(texts))),
                    pa.array(np.concatenate(sizes), pa.int32()),
                    pa.array(spelled, pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate(counts), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])

    return run


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, phrase, n): all phrases of up to LONGEST words that occur ``least`` times or more.

    A row of no words holds the number of all words of a language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "phrase-shards")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int")
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(folder)
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)
    share = -(-least // SHARDS)
    filters = [PhraseFilter()]  # what was known before each scan
    for scan in range(SHARDS * (LONGEST - 1)):
        cycle_ago = filters[scan - SHARDS] if scan >= SHARDS else None
        if cycle_ago and (cycle_ago.words == filters[scan].words).all():
            break
        counted = texts.where(F.col("shard") == scan % SHARDS).select("lang", "text")
        counted = counted.mapInArrow(tidy(_scan(filters[scan], cycle_ago)), "key bigint, n bigint")
        reached = counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= share)
        filters.append(filters[scan].with_keys(reached.select("key")))
    named = docs.select("lang", "text").mapInArrow(tidy(_named(filters[-1])), "lang string, words int, phrase string, n bigint")
    return named.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _wide(c: Column | str) -> Column:
    """A count as a number that products of counts fit into."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of each language: phrases of 2 to LONGEST words.

    ``docs`` needs lang and text. A phrase that occurs ``a`` times is cut where that speaks most against
    it: into two parts that occur l and r times, for the least floor(2,000,000 a / (l + r)), which is 1,000,000
    for parts that never stand apart. Phrases are left out if ``absorbed`` percent or more of their
    occurrences are part of one longer phrase. Returns lang, rank (from 1), phrase, a, l, r, n (all words
    of the language) and score; equal scores go by a, then by phrase.

    A null text has no words and a null language is ``und``. Repeated rows count as often as they occur. No
    text is too long, as texts are read piece by piece.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = saved(frequent_phrases(texts, least), "frequent-phrases")
    longer = phrases.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("parts", first, size), " ")

    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(weakest)

    sizes = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.array_join(F.slice("parts", first, size), " "))))
    within = longer.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    stands_alone = F.col("inside").isNull() | (100 * _wide("inside") < absorbed * _wide("a"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(stands_alone)

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = phrases.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
