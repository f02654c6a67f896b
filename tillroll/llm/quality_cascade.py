"""Quality rules as a short-circuit cascade.

Every rule looks at a few measures of a text and rejects it or lets it pass. On a small sample the
cascade measures how long each rule takes and how many texts it rejects, and then asks the rules with
the most rejections per second first; a text that one rule has rejected is not shown to the next. The
order changes the time only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_batches
from tillroll.session import ship_package

# Documents on which the rules are timed.
SAMPLE_ROWS = 1_000

Measures = dict[str, np.ndarray]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def _n_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(text_batches.words(data, offsets)[2])


def _word_chars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code points in words: bytes that are neither white space nor the rest of a longer character."""
    return text_batches.per_text(~text_batches.IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)


def _n_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return text_batches.per_text(_IS_SYMBOL[data], offsets)


def _letter_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, ends, first = text_batches.words(data, offsets)
    letters = np.append(0, np.cumsum(_IS_LETTER[data]))
    return text_batches.per_text(letters[ends] > letters[starts], first)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of each line that holds a word."""
    starts, ends = text_batches.spans(data != 10, offsets)
    visible = np.append(0, np.cumsum(~text_batches.IS_SPACE[data]))
    full = visible[ends] > visible[starts]
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _n_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(_lines(data, offsets)[2], minlength=len(offsets) - 1)


def _n_dup_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines equal to an earlier line of the same text."""
    starts, ends, text = _lines(data, offsets)
    lines = text_batches.mixed(text_batches.hashed(data, starts, ends) + text.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    return np.bincount(text, minlength=len(offsets) - 1) - np.bincount(text[first], minlength=len(offsets) - 1)


def _n_repeat_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words that lie in three words in a row which the text has more than once."""
    starts, ends, first = text_batches.words(data, offsets)
    words = text_batches.hashed(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.flatnonzero(text[2:] == text[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    windows = text_batches.mixed(text_batches.hashed(words, at, at + 3) + text[at].astype(np.uint64))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[at[again] + i] = True
    return text_batches.per_text(covered, first)


MEASURES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "n_words": _n_words,
    "word_chars": _word_chars,
    "n_symbols": _n_symbols,
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
    "n_lines": _n_lines,
    "letter_words": _letter_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` is true of the measures it names."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[[Measures], np.ndarray]


FEW_WORDS = Rule("few_words", ("n_words",), lambda m: m["n_words"] < 50)
REPETITION = Rule("repetition", ("n_words", "n_repeat_words"), lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"])
RULES = (
    FEW_WORDS,
    REPETITION,
    Rule("symbols", ("n_words", "n_symbols"), lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", ("n_lines", "n_dup_lines"), lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word_length", ("n_words", "word_chars"), lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"])),
    Rule("wordless", ("n_words", "letter_words"), lambda m: 10 * m["letter_words"] < 8 * m["n_words"]),
)


def _some(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of some of the texts."""
    if len(rows) == len(offsets) - 1:
        return data, offsets
    lengths = np.diff(offsets)[rows]
    ends = np.append(0, np.cumsum(lengths))
    where = np.repeat(offsets[rows] - ends[:-1], lengths) + np.arange(ends[-1])
    return data[where], ends


def cascade(data: np.ndarray, offsets: np.ndarray, rules: Sequence[Rule], report: Sequence[str]) -> tuple[np.ndarray, Measures]:
    """Which texts no rule rejects, and the measures to report, completed for rejected texts as well."""
    n = len(offsets) - 1
    values: Measures = {}
    known: dict[str, np.ndarray] = {}

    def measure(name: str, rows: np.ndarray) -> None:
        values.setdefault(name, np.zeros(n, np.int64))
        known.setdefault(name, np.zeros(n, bool))
        rows = rows[~known[name][rows]]
        if len(rows):
            values[name][rows] = MEASURES[name](*_some(data, offsets, rows))
            known[name][rows] = True

    alive = np.arange(n)
    for rule in rules:
        for name in rule.needs:
            measure(name, alive)
        alive = alive[~rule.rejects({name: values[name][alive] for name in rule.needs})]
    for name in report:
        measure(name, np.arange(n))
    kept = np.zeros(n, bool)
    kept[alive] = True
    return kept, {name: values[name] for name in report}


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected texts per second, measured on at most ``sample_rows`` documents."""
    ship_package(docs.sparkSession)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for _, data, offsets in text_batches.slices(batch):
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += rule.rejects({n: MEASURES[n](data, offsets) for n in rule.needs}).sum()
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)], names=["rule", "seconds", "rejected"])

    found = docs.select("text").limit(sample_rows).mapInArrow(profile, "rule int, seconds double, rejected bigint")
    worth = {r["rule"]: r["worth"] for r in found.groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth")).collect()}
    return sorted(rules, key=lambda rule: -worth.get(rules.index(rule), 0.0))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()) -> DataFrame:
    """Add ``kept`` and the measures named in ``report`` to every document.

    Columns of the same names are replaced; all rows stay. A null text counts as an empty one, which
    has no words and is rejected.
    """
    ordered = order_rules(docs, rules)
    docs = docs.drop("kept", *report)
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in report), T.StructField("kept", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_batches.slices(batch):
                kept, values = cascade(data, offsets, ordered, report)
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(values[n]) for n in report), pa.array(kept)], names=[*names, *report, "kept"])

    return docs.mapInArrow(run, schema)


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document; base_failed tells if length or repetition alone reject it."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(docs.select("doc_id", "text"), RULES, report)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *report, failed.alias("base_failed"), "kept")
