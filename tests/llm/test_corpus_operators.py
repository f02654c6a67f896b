"""Corpus operators against brute force, exact round trips and held-out accuracy, on built rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    balanced_shards,
    byte_bpe,
    chat_examples,
    corpus_jobs,
    language_id,
    license_scan,
    nearest_neighbours,
    quality_cascade,
    repeated_passages,
    simhash_groups,
    source_mix,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, ids string"
SYLLABLES = {"en": ["the", "ing", "ould", "th", "er", "wh"], "de": ["sch", "ung", "keit", "ein", "der", "ü"]}


def made_up_text(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, repeated rows, null, empty and long texts."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(3, 200), rng.choice(["en", "de"])) for _ in range(60)]
    passage = made_up_text(rng, 60)
    texts += [f"{made_up_text(rng, 20)}\n{passage}\n{made_up_text(rng, 20)}" for _ in range(6)]
    texts += [texts[3]] * 9 + [texts[8] + " " + word for word in ("one", "two", "three")]
    texts += [None, "", " \n\t", "12 34", "word " * 300, made_up_text(rng, 30_000), "ÄÖ\x00 | é　x", passage + " " + passage]
    made = [(i, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, 1, "x", "y") for i, t in enumerate(texts)]
    return [*made, made[0], made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_chat_examples_read_back_exactly(spark):
    # Made-up turns, some of which imitate control strings.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "<\\\\|", "", None, "plain"]
    turns = [(c, t, role, said[(c + t) % 6]) for c in (1, 2) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", "user"])]
    turns += [(3, 0, "user", "hello"), (3, 0, "user", "hello"), (4, 0, None, "x"), (4, None, "a\nb\\n", "y"), (None, 1, "assistant", "z")]
    examples = chat_examples.prefix_target_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = defaultdict(list)
    for r in examples.orderBy("example").collect():
        found[r.conv_id].append(r)
    for conv in (1, 2):
        expected = [(role, text or "") for c, _, role, text in turns if c == conv]
        assert chat_examples.parse(found[conv][-1].text) == expected
        replies = [e for e in found[conv] if e.loss_from is not None]
        assert [chat_examples.unescape(e.text[e.loss_from : e.loss_to]) for e in replies] == [t for r, t in expected if r == "assistant"]
        assert [chat_examples.parse(e.text) for e in replies] == [expected[:3], expected[:5]]
    assert chat_examples.parse(found[3][0].text) == [("user", "hello")] * 2
    assert chat_examples.parse(found[4][0].text) == [("a\nb\\n", "y"), ("", "x")]
    digest = chat_examples.read_back(examples).where("conv_id = 3").first()
    assert digest.turns_sha256 == hashlib.sha256(b"user\nhello\nuser\nhello\n").hexdigest() and digest.loss_chars == 0


def test_quality_measures_equal_plain_counting(docs, rows):
    found = quality_cascade.quality_report(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        words, lines, seen = WORD.findall(texts[r.doc_id]), [x for x in texts[r.doc_id].split("\n") if WORD.search(x)], set()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        seen = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(seen))
        assert r.base_failed == (len(words) < 50 or 100 * len(seen) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_rule_order_does_not_change_the_verdict(docs):
    data = [(t or "").encode() for t, in docs.select("text").collect()]
    offsets = np.append(0, np.cumsum([len(t) for t in data]))
    data = np.frombuffer(b"".join(data), np.uint8)
    forth = quality_cascade.cascade(data, offsets, quality_cascade.RULES, ())[0]
    assert (forth == quality_cascade.cascade(data, offsets, quality_cascade.RULES[::-1], ())[0]).all()


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = balanced_shards.assign_shards(docs, 5).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
    assert len(found) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in groups.values())


def test_full_shards_exchange_documents(spark):
    texts = [f"text {i % 300}" for i in range(600)] + [f"more {i % 40}" for i in range(200)]
    found = balanced_shards.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 8).collect()
    groups = defaultdict(set)
    for r in found:
        groups[texts[r.doc_id]].add(r.shard)
    assert sorted(r.doc_id for r in found) == list(range(800)) and set(Counter(r.shard for r in found).values()) == {100}
    # Every text has copies, so no place is free; only the last group of a shard may have to be split.
    assert sum(len(shards) > 1 for shards in groups.values()) <= 8


def test_bpe_equals_the_reference_encoder():
    with open(corpus_jobs.default_ranks(), "rb") as file:
        ranks = byte_bpe.read_ranks(file)
    encoder = byte_bpe.Chunks(byte_bpe.Vocabulary(ranks))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, tokens = random.Random(2), [t.decode("utf-8", "ignore") for t in ranks]
    alphabets = [list("ab einrst\n\t'"), tokens, ["a", "aa", "=", "==", "  ", "\n\n", "\x1c", "\x85", " ", "é", "漢"]]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 40))) for _ in range(3000)] + ["ab" * 50_000, " " * 5000]
    for text in texts:
        assert [*memoryview(encoder.encode(text)).cast("I")] == known.encode_ordinary(text)


def test_tokens_decode_to_the_texts(docs, rows):
    tokens = byte_bpe.decode(byte_bpe.encode(docs, corpus_jobs.default_ranks()), corpus_jobs.default_ranks())
    assert Counter((r.doc_id, bytes(r.decoded)) for r in tokens.collect()) == Counter((r[0], (r[1] or "").encode()) for r in rows)


def test_the_last_stage_gives_the_digest_of_the_decoded_text(spark, docs, rows):
    found = corpus_pipeline.token_ids(spark, docs, "").select("doc_id", "decoded_sha256").collect()
    assert Counter(map(tuple, found)) == Counter((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs(docs, rows):
    found = simhash_groups.near_duplicate_groups(docs).collect()
    bits = {r[0]: plain_fingerprint(r[1]) for r in rows if len(r[1] or "") < 10_000}
    assert all(int(r.fingerprint, 16) == bits[r.doc_id] for r in found if r.doc_id in bits) and len(found) == len(rows)
    bits = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            group[i] = min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == group
    assert sorted(r.doc_id for r in simhash_groups.keep_one_of_each(docs).collect()) == sorted(set(group.values()))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d, e = (made_up_text(rng, 80) for _ in range(5))
    made = [(None, a), (None, a), (None, b), (1, c), (1, d), (0, d), (2, e), (2, e), (None, e)]
    kept = simhash_groups.keep_one_of_each(spark.createDataFrame(made, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (1, c), (0, d), (2, e)])


def test_near_fingerprints_always_share_a_cell(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    both = spark.createDataFrame(pairs, "a bigint, b bigint")
    for blocks in simhash_groups.BLOCKS:
        cells = F.arrays_overlap(simhash_groups.grid_cells(F.col("a"), blocks), simhash_groups.grid_cells(F.col("b"), blocks))
        assert both.where(~cells).count() == 0


def test_the_grid_gets_finer_with_more_fingerprints():
    blocks = [simhash_groups.blocks_for(10**n) for n in range(12)]
    assert blocks == sorted(blocks) and blocks[0] == 6 and blocks[-1] > 7


def test_manhattan_distance_of_segment_counts():
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(50)]
    coded = [int(c) for c in simhash_groups.segment_counts(np.array(values, np.uint64))]
    counts = [[(v >> i & 3).bit_count() for i in range(0, 64, 2)] for v in values]
    for a, x, v in zip(coded, counts, values):
        for b, y, w in zip(coded, counts, values):
            assert (a ^ b).bit_count() == sum(abs(i - j) for i, j in zip(x, y)) <= (v ^ w).bit_count()


def test_licences_are_found_and_named(spark):
    texts = [
        "Intro. Licensed under the Apache License, Version 2.0.", "mit LICENSE and MIT-License", "Licensed under CC BY-NC 4.0.",
        "the general public of the license", None, "x " * 5000 + "This work is licensed under the GNU General Public License, version 3.",
    ]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.base_labels for r in found] == ["apache", "mit", "", "", "", "gpl"]
    assert [r.labels for r in found] == ["apache,apache-2.0", "mit", "cc-by-nc-4.0", "", "", "gpl,gpl-3.0"]
    assert tuple(found[1])[1:5] == (5, 2, 0, 3) and found[4].n_words == 0 and found[5].first_word == 5007


def licence_labels(spark, texts):
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    return [r.labels for r in sorted(found, key=lambda r: r.doc_id)]


def test_licences_with_common_wording_are_told_apart(spark):
    gnu = """
     * This {} is free software; you can redistribute it and/or
     * modify it under the terms of the GNU {}General Public
     * License as published by the Free Software Foundation; either
     * version {} of the License, or (at your option) any later version."""
    kinds = [("program", "", "2"), ("program", "", "3"), ("library", "Lesser ", "2.1"), ("library", "Lesser ", "3"), ("program", "Affero ", "3")]
    bsd = license_scan.BSD_CONDITIONS.replace("1. ", "* ").replace("2. ", "* ")
    texts = [gnu.format(*kind) for kind in kinds] + [
        bsd + "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        bsd + "\n* Neither the name of Some Made-up Institute of Examples nor the names of its contributors may be used to endorse "
        "or promote products derived from this software\n\nTHIS SOFTWARE IS PROVIDED BY",
        gnu.format(*kinds[0]) + gnu.format(*kinds[3]),
        "as published by the Free Software Foundation, version 3 of the License",
    ]
    assert licence_labels(spark, texts) == [
        "gpl,gpl-2.0", "gpl,gpl-3.0", "gpl,lgpl-2.1", "gpl,lgpl-3.0", "agpl-3.0,gpl", "bsd,bsd-2-clause", "bsd,bsd-3-clause",
        "gpl,gpl-2.0,lgpl-3.0", "",
    ]


def test_notices_equal_a_plain_search_for_their_phrases():
    """Made-up texts of licence words: the index must find each notice of one phrase wherever the phrase stands."""
    rng = random.Random(6)
    single = [(n.label, license_scan.words_of(n.phrases[0])) for n in license_scan.NOTICES if len(n.phrases) == 1]
    common = sorted(license_scan.VOCABULARY)
    for _ in range(300):
        words = [w for _ in range(rng.randint(1, 12)) for w in (rng.choice(single)[1][: rng.randint(1, 12)] if rng.random() < 0.5 else [rng.choice(common)])]
        weights = {w: rng.random() for w in common}
        found = license_scan.notices(words, license_scan._licence_places(words), weights)
        joined = b" " + b" ".join(words) + b" "
        labels = {label for label, phrase in single if b" " + b" ".join(phrase) + b" " in joined}
        assert labels <= set(found) and all(0 < share <= 1 for share in found.values())
        assert set(found) - labels <= {n.label for n in license_scan.NOTICES if len(n.phrases) > 1}


def test_a_document_with_every_notice_gets_every_label(spark):
    every = "\n\n".join(n.text for n in license_scan.NOTICES)
    # Made-up documents in which the words of the short notices are common, so that all others are rarer.
    short = " ".join(n.text for n in license_scan.NOTICES if n.label.startswith(("apache", "cc", "gpl")))
    texts = [every, *[short] * 5]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").first()
    labels = {n.label for n in license_scan.NOTICES} | set(license_scan.NAMES.values())
    assert found.labels == ",".join(sorted(labels))


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32)
    vectors[100:140] = vectors[20]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 32), (2040, [float("nan")] + [1.0] * 31), (2060, [None] + [1.0] * 31), (2080, [1.0])]
    found = nearest_neighbours.neighbours_of_every_twentieth(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"))
    lists = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        lists[r.query_id].append((r.vec_id, r.score))
    assert set(lists) == set(range(0, 1500, 20)) and all(len(x) == 20 for x in lists.values())
    exact, hits = vectors.astype(np.float64), 0
    for query, near in lists.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near)
    assert hits / (20 * len(lists)) >= 0.9
    assert [i for i, _ in lists[20]] == list(range(100, 120))


def test_language_is_recognised_on_held_out_texts(spark, no_docs):
    rng = random.Random(9)
    made = [(i, made_up_text(rng, rng.randint(5, 60), lang), lang) for i in range(400) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame([*made, (900, None, "en"), (901, "123 !", None), (902, "", "de")], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.language_predictions(docs).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in made if found[i].held_out]
    assert len(held) > 80 and sum(a == b for a, b in held) / len(held) > 0.97
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert {r.doc_id for r in language_id.in_known_languages(docs).collect()} >= {i for i, t, _ in made if len(t) > 100}


def test_texts_in_an_unlearned_language_are_rejected(spark):
    rng = random.Random(12)
    made = [(i, made_up_text(rng, rng.randint(30, 60), lang), lang) for i in range(600) for lang in [rng.choice(["en", "de"])]]
    # A made-up language that no label names.
    other = [(i, " ".join("".join(rng.choices(["ka", "mo", "zi", "pu", "lla"], k=3)) for _ in range(40)), None) for i in range(1000, 1100)]
    kept = {r.doc_id for r in language_id.in_known_languages(spark.createDataFrame(made + other, "doc_id bigint, text string, lang string")).collect()}
    assert not kept & {i for i, _, _ in other}
    assert len(kept) >= 0.98 * len(made)


def test_repeated_passages_equal_plain_windows(docs, rows):
    split = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in split:
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.kept_digests(docs).collect())) == expected


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = [(i, made_up_text(rng, rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", None])) for i in range(900)]
    frame = spark.createDataFrame([*docs, docs[0], (900, None, "a")], "doc_id bigint, text string, source string")
    found = source_mix.words_taken(frame)
    rows = found.collect()
    names = {d[0]: d[2] for d in docs}
    words, taken, target = Counter(), Counter(), {}
    for r in rows:
        name = names.get(r.doc_id, "a")
        words[name] += r.size
        taken[name] += r.taken
        target[name] = r.target
        assert r.taken in {r.size * n for n in range(4)}
    total = sum(words.values())
    first = min(3 * words["a"], total * 5 / 8)
    assert target["a"] == pytest.approx(first) and sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[n] - target[n]) <= 60 for n in target)
    assert Counter(rows) == Counter(source_mix.words_taken(frame.repartition(7)).collect())
    mixed = source_mix.mixed_corpus(frame)
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())


def test_pivotal_rounding_keeps_the_words_and_the_chances():
    rng = np.random.default_rng(0)
    sizes, shares = np.array([5.0, 9, 1, 7, 3, 8]), np.full(6, 0.3)
    rounded = np.array([source_mix.pivotal(sizes, shares, rng, True) for _ in range(20_000)])
    assert set(np.unique(rounded)) == {0.0, 1.0}
    assert np.abs(rounded.mean(axis=0) - 0.3).max() < 0.02


def test_empty_tables_give_empty_results(no_docs):
    for job in (
        quality_cascade.quality_report, balanced_shards.assign_shards, simhash_groups.near_duplicate_groups, license_scan.scan,
        language_id.language_predictions, repeated_passages.kept_digests, source_mix.words_taken, source_mix.mixed_corpus,
        simhash_groups.keep_one_of_each, repeated_passages.without_repeated_passages, language_id.in_known_languages,
    ):
        assert job(no_docs).count() == 0
    assert byte_bpe.token_digests(no_docs, corpus_jobs.default_ranks()).count() == 0


def test_stages_keep_columns_that_are_named_like_their_own(spark, rows):
    schema = DOCS.replace("n_chars", "unit").replace("kept", "runs").replace("ids", "bits")
    named = spark.createDataFrame(rows, schema)
    for stage in (language_id.in_known_languages, simhash_groups.keep_one_of_each, repeated_passages.without_repeated_passages, source_mix.mixed_corpus):
        found = stage(named)
        assert found.dtypes == named.dtypes
        assert {(r.unit, r.runs, r.bits) for r in found.collect()} == {(1, "x", "y")}


def test_stages_keep_the_columns(docs):
    for stage in (language_id.in_known_languages, simhash_groups.keep_one_of_each, repeated_passages.without_repeated_passages, source_mix.mixed_corpus):
        assert stage(docs).dtypes == docs.dtypes
        assert stage(docs).count() > 0
