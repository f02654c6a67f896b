"""Near-duplicate sets, collocations and hard negatives against brute force, on built rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations, hard_negatives, odd_sketches, text_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, id string, n string, component string"


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies by a changed word, copies, very short ones, nulls, repeated rows."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "of", "the", "Ä", "x1", "delta", "and", "zeta", "É", "mu"]
    texts = []
    for _ in range(12):
        base = [w + rng.choice([" ", "  ", ", ", ".\n", "\t"]) for w in rng.choices(words, k=rng.randint(30, 160))]
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words) + " "
            texts.append("".join(copy))
    texts += [None, "", " \n", "one two", "ONE  two", "one two three", texts[0], texts[0].upper(), "the of " * 40_000]
    made = [(i, t, [None, "en", "de"][i % 3], "a", "b", "c") for i, t in enumerate(texts)]
    return [*made, made[2], made[-1]]


def test_similar_document_groups_equal_all_pairs(spark, rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(lower_ascii(text or ""))
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, *_) in zip(group, rows):
        least[g].append(doc_id)
    expected = sorted((r[0], len(s), min(least[g]), r[0] == min(least[g])) for r, s, g in zip(rows, sets, group))
    found = odd_sketches.similar_document_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected
    assert len(set(group)) < len(rows) - 10


def test_large_groups_are_compared_block_by_block(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, odd_sketches.similar_document_groups(docs).collect()))
    monkeypatch.setattr(odd_sketches, "BAND_BLOCK", 2)
    monkeypatch.setattr(odd_sketches, "SET_BLOCK", 1000)
    assert sorted(map(tuple, odd_sketches.similar_document_groups(docs).collect())) == whole


def plain_collocations(rows, least, absorbed, most):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= absorbed * count[p[i : i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("least,absorbed,most", [(3, 80, 2000), (5, 100, 7)])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, least, absorbed, most):
    monkeypatch.setattr(text_batches, "SLICE_BYTES", 5000)  # long texts are then read in parts
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least, absorbed, most)
    expected = sorted(plain_collocations(rows, least, absorbed, most))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 15


def test_hashes_tell_runs_apart_that_fool_powers_of_two():
    one, other = b"a", b"b"
    for _ in range(10):
        one, other = one + other, other + one
    data = np.frombuffer(one + b" " + other + b" " + one, np.uint8)
    found = text_batches.hashed(data, np.array([0, 1025, 2050]), np.array([1024, 2049, 3074]))
    assert found[0] == found[2] != found[1]


def plain_negatives(vectors, positives=5, negatives=3):
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in vectors
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, a, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-int(a @ v), i, other) for i, v, other in usable if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            for rank, (negative, score) in enumerate(fits[:negatives], 1):
                yield anchor, p, rank, negative, -positive, score


def test_hard_negatives_equal_exhaustive_search(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # Made-up vectors around a few centres, with copies under other labels, gaps and values that aren't numbers.
    centres = rng.normal(size=(6, 12))
    vectors = [(i, (centres[i % 6] + rng.normal(size=12) * 0.4).tolist(), int(rng.integers(3))) for i in range(400)]
    vectors += [(400 + i, vectors[i][1], (vectors[i][2] + i) % 3) for i in range(60)]
    vectors += [(500, None, 1), (505, [None] * 12, 1), (510, [float("nan")] * 12, 1), (515, [float("inf")] * 12, 2), (520, [0.5] * 12, None)]
    frame = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id bigint, embedding array<float>, label int, row string").repartition(5)
    exact = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in vectors]
    expected = sorted(plain_negatives(exact))
    assert sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 5 == 0).collect())) == expected and len(expected) > 200
    for name, size in (("BLOCK_ROWS", 8), ("SHELF_BLOCKS", 2), ("PAGE_ZONES", 3), ("ANCHOR_ROWS", 5)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 5 == 0).collect())) == expected


def test_neighbours_along_the_hilbert_curve_touch():
    points = np.array(list(product(range(8), repeat=3)))
    order = np.argsort(hard_negatives.hilbert_keys(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert odd_sketches.similar_document_groups(none).count() == 0
    assert collocations.collocations(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).count() == 0
