"""MinHash near-duplicates against a comparison of all shingle sets."""

import random

import numpy as np
import pytest

from reviewlake.llm.minhash import (VALUES, least_agreement, likely_texts, near_duplicates, region_blocks, region_pairs,
                                    shingles)


def by_comparing_all(rows, words_each, percent):
    sets = [(i, shingles(text, words_each)) for i, text in rows]
    group = list(range(len(sets)))

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(x)] = find(y)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(s), least[find(k)], least[find(k)] == i) for k, (i, s) in enumerate(sets))


@pytest.fixture(scope="module")
def copies():
    """Texts with copies in which ever more words are replaced, so many lie near the limit; one large group."""
    draw, out = random.Random(11), []
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    for copies in [3] * 40 + [300]:
        text = [word() for _ in range(120)]
        for _ in range(copies):
            changed = list(text)
            for _ in range(draw.randint(0, 9)):
                changed[draw.randrange(120)] = word()
            out.append(" ".join(changed))
    draw.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("words_each", [2, 5])
def test_equals_comparing_all(spark, copies, words_each):
    table = spark.createDataFrame(copies, "doc_id long, text string").repartition(5)
    found = sorted(map(tuple, near_duplicates(table, words_each).collect()))
    assert found == by_comparing_all(copies, words_each, 80)


def test_odd_texts(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    twice = odd_docs.unionByName(odd_docs.where("doc_id = 9"))
    found = sorted(map(tuple, near_duplicates(twice, 2).distinct().collect()))
    assert found == by_comparing_all(rows, 2, 80)


def test_rows_without_id(spark):
    said = "the same words stand in all of these rows"
    table = spark.createDataFrame([(None, said), (5, said), (None, "else"), (None, None), (3, "")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(table, 2).collect()), key=str)
    assert found == sorted([(None, 8, 5, False), (5, 8, 5, True), (None, 1, None, True), (None, 0, None, True),
                            (3, 0, 3, True)], key=str)


def test_empty_table(spark, no_docs):
    assert near_duplicates(no_docs, 2).collect() == []


def test_crowded_region_lists_pairs_in_proportion():
    n = 5000
    prefixes = np.ones((n, 8), np.uint32)
    prefixes[:, 3:] = np.random.default_rng(1).integers(0, 3, (n, 5))
    prefixes = prefixes[np.lexsort(prefixes.T[::-1])]
    pairs = sum(len(a) for a, _, _ in region_pairs(prefixes, np.zeros(n, int), np.arange(n)))
    assert n - 1 <= pairs < 10 * n
    assert not list(region_pairs(prefixes, np.zeros(n, int), np.zeros(n, int)))


def crowd(n, same):
    """The sorted prefixes and sketches of n texts that share three values and, in the rest, ``same`` of all."""
    draw = np.random.default_rng(2)
    sketches = np.where(draw.random((n, VALUES)) < same, 0, draw.integers(0, 16, (n, VALUES)))
    return np.ones((n, 8), np.uint16), sketches.astype(np.uint8)


def test_texts_still_apart_meet_once_and_not_in_pairs():
    n = 1000
    prefixes, sketches = crowd(n, 0.9)
    groups = np.arange(n) // 2
    blocks = list(region_blocks(prefixes, np.zeros(n, int), groups, sketches, least_agreement(80), np.arange(n)))
    assert sorted(np.concatenate([row for _, row, _ in blocks])) == list(range(n))


def test_texts_that_share_only_a_phrase_are_no_candidates():
    n = 1000
    prefixes, sketches = crowd(n, 0.2)
    found = region_blocks(prefixes, np.zeros(n, int), np.arange(n), sketches, least_agreement(80), np.arange(n))
    assert sum(len(row) for _, row, _ in found) < n // 10


def test_text_beside_a_group_is_sent_once():
    n = 500
    prefixes, sketches = crowd(n, 0.9)
    groups = np.where(np.arange(n) == 250, 1, 0)
    (block, row, late), = region_blocks(prefixes, np.zeros(n, int), groups, sketches, 0, np.arange(n))
    assert set(block) == {250} and len(set(zip(block, row))) == n and set(row[~late]) == {250}


def test_texts_without_candidates_stay_where_they_are(spark):
    """All wanted texts are found, also repeated and null ids; nearly all others are left out before the join."""
    docs = spark.range(5000).selectExpr("nullif(id, 7) AS doc_id", "concat('text ', id) AS text")
    ids = docs.selectExpr("doc_id", "xxhash64(text) AS text_id")
    wanted = ids.where("doc_id % 50 = 0 OR doc_id IS NULL")
    got = likely_texts(docs.unionByName(docs.limit(1)), wanted)
    assert got.columns == ["doc_id", "text_id", "text"]
    assert wanted.exceptAll(got.select("doc_id", "text_id")).isEmpty()
    assert 102 <= got.count() < 700
    assert likely_texts(docs, wanted.limit(0)).isEmpty()
