"""Licence notices in texts, found through a positional index of rare words.

The index lists, for every licence word, the notices that hold it and where. A text is looked up by its
licence words, the rarest in the corpus first: the first word found of each mandatory phrase says where the
notice would begin. A notice counts if its phrases agree about that, and if each really stands there word
for word. Every notice is looked for by itself, however many others a text carries, so that licences with much
wording in common are told apart. Plain names of licences are reported as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package


@dataclass(frozen=True)
class Notice:
    """A notice, and the phrases of it that must be there word for word, in their order."""

    label: str
    text: str
    phrases: tuple[str, ...]


def _gnu(label: str, work: str, name: str, version: str) -> tuple[Notice, Notice]:
    """The notice that the GNU licences ask for, and the usual short one."""
    full = (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    short = f"This work is licensed under the {name}, version {version}"
    return (
        Notice(label, full, (f"{name} as published by the Free Software Foundation", f"version {version} of the License")),
        Notice(label, short, (f"{name}, version {version}",)),
    )


BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Wording of common licence notices.
NOTICES = (
    *_gnu("agpl-3.0", "program", "GNU Affero General Public License", "3"),
    *_gnu("gpl-2.0", "program", "GNU General Public License", "2"),
    *_gnu("gpl-3.0", "program", "GNU General Public License", "3"),
    *_gnu("lgpl-2.1", "library", "GNU Lesser General Public License", "2.1"),
    *_gnu("lgpl-3.0", "library", "GNU Lesser General Public License", "3"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License, Version 2.0",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ("Redistribution and use in source and binary forms",)),
    Notice(
        "bsd-2-clause",
        BSD_CONDITIONS + " THIS SOFTWARE IS PROVIDED",
        ("Redistribution and use in source and binary forms", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ),
    Notice(
        "bsd-3-clause",
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        ("Redistribution and use in source and binary forms", "used to endorse or promote products derived from this software"),
    ),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("CC BY-NC 4.0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("CC BY-SA 4.0",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    Notice("mit", "Released under the MIT License", ("under the MIT License",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("free of charge, to any person obtaining a copy",)),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("Mozilla Public License, v. 2.0",)),
)

# Words by which a notice may be longer or shorter between two mandatory phrases, such as a holder's name.
DRIFT = 20

# Names that count wherever their words stand together.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# A-Z become lower case, other ASCII characters that are no digits or letters separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _place(phrase: list[bytes], template: list[bytes]) -> int:
    """Where a phrase stands in its notice."""
    return next(i for i in range(len(template)) if template[i : i + len(phrase)] == phrase)


TEMPLATES = [words_of(n.text) for n in NOTICES]
# For each notice, its mandatory phrases and where each stands in it.
PHRASES = [[(_place(p, template), p) for p in map(words_of, n.phrases)] for n, template in zip(NOTICES, TEMPLATES)]
MANDATORY = [frozenset(w for _, phrase in phrases for w in phrase) for phrases in PHRASES]
NAME_WORDS = {tuple(words_of(name)): label for name, label in NAMES.items()}
VOCABULARY = frozenset(w for words in [*MANDATORY, *NAME_WORDS] for w in words)

# The index: for each word, the (notice, phrase, place in the notice) where it stands.
POSTINGS: dict[bytes, list[tuple[int, int, int]]] = {}
for _n, _phrases in enumerate(PHRASES):
    for _p, (_at, _phrase) in enumerate(_phrases):
        for _i, _word in enumerate(_phrase):
            POSTINGS.setdefault(_word, []).append((_n, _p, _at + _i))


def named_places(words: list[bytes], places: dict[bytes, list[int]]) -> list[tuple[int, str]]:
    """(first word, label) wherever a licence is called by its name."""
    found = []
    for name, label in NAME_WORDS.items():
        found += [(i, label) for i in places.get(name[0], ()) if tuple(words[i : i + len(name)]) == name]
    return found


def possible_starts(places: dict[bytes, list[int]], weights: dict[bytes, float]) -> dict[int, dict[int, list[int]]]:
    """Where each notice would begin by the rarest word of each of its phrases: {notice: {phrase: starts}}.

    Notices of which the text lacks a mandatory word are left out.
    """
    found: dict[int, dict[int, list[int]]] = {n: {} for n, needed in enumerate(MANDATORY) if needed <= places.keys()}
    if found:
        for word in sorted(POSTINGS.keys() & places.keys(), key=lambda w: (-weights.get(w, 0.0), w)):
            for notice, phrase, at in POSTINGS[word]:
                if notice in found and phrase not in found[notice]:
                    found[notice][phrase] = [i - at for i in places[word]]
    return found


def _near(starts: list[int], others: list[int]) -> list[int]:
    """Those of ``starts`` that are within DRIFT of one of ``others``; both are in order."""
    return [s for s in starts if (i := bisect_left(others, s - DRIFT)) < len(others) and others[i] <= s + DRIFT]


def notices(words: list[bytes], places: dict[bytes, list[int]], weights: dict[bytes, float]) -> dict[str, float]:
    """Labels of the notices in a text, each with the share of its words that stand in place."""
    labels: dict[str, float] = {}
    for notice, by_phrase in possible_starts(places, weights).items():
        template, agreed, starts = TEMPLATES[notice], None, set()
        for p, (at, phrase) in enumerate(PHRASES[notice]):
            begins = by_phrase[p] if agreed is None else _near(by_phrase[p], agreed)
            agreed = [s for s in begins if s + at >= 0 and words[s + at : s + at + len(phrase)] == phrase]
            starts.update(agreed)
        if agreed:
            label = NOTICES[notice].label
            matched = max(sum(s + i >= 0 and words[s + i : s + i + 1] == [w] for i, w in enumerate(template)) for s in starts)
            labels[label] = max(labels.get(label, 0.0), matched / len(template))
    return labels


def _licence_places(words: list[bytes]) -> dict[bytes, list[int]]:
    places: dict[bytes, list[int]] = {}
    for i, w in enumerate(words):
        if w in VOCABULARY:
            places.setdefault(w, []).append(i)
    return places


def word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of every licence word over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, Counter()
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                seen.update(VOCABULARY.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([b"", *seen], pa.binary()), pa.array([total, *seen.values()], pa.int64())], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(r["word"]): r["n"] for r in found}
    total = counts.pop(b"", 0)
    return {w: log((1 + total) / (1 + n)) for w, n in counts.items()}


def scan(docs: DataFrame) -> DataFrame:
    """Licences that each whole text names or carries a notice of.

    ``docs`` has doc_id and text. Returns doc_id, n_words, n_base (places where a licence is named),
    first_word and last_word (least and greatest start of these, null if none), base_labels, labels
    (names and notices; both distinct, sorted and joined by commas) and score: the best share of a
    notice's words found in place, or 1 for a name. A null or empty text has no words and no labels.
    Repeated rows give repeated results. The words of one text are held in memory together.
    """
    ship_package(docs.sparkSession)
    weights = word_weights(docs)
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                places = _licence_places(words)
                named = named_places(words, places)
                carried = notices(words, places, weights) if places else {}
                starts, names = [i for i, _ in named], {label for _, label in named}
                score = 1.0 if names else max(carried.values(), default=0.0)
                rows.append((doc_id, len(words), len(named), min(starts, default=None), max(starts, default=None), ",".join(sorted(names)), ",".join(sorted(names | set(carried))), score))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
