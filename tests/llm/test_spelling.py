"""Spelling variants against a comparison of every two words."""

import random

import pytest

from reviewlake.llm.spelling import count_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_comparing_all(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        first = min(found, key=lambda v: (-words[v], v), default=None)
        if first and words[first] >= 2 * words[w]:
            form[w] = first
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(out)


def rows(df):
    return sorted(tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in df.collect())


@pytest.fixture(scope="module")
def counts():
    """Short words of few letters, so that most have neighbours; ties, accents and very long words."""
    draw = random.Random(3)
    words = {"".join(draw.choice("abéÿ") for _ in range(draw.randint(4, 7))): draw.choice([1, 2, 3, 3, 6, 12, 24, 50])
             for _ in range(500)}
    long = "ab" * 60
    return words | {long: 9, long + "a": 4, long[:-1] + "é": 3, "aaaaaa": 7, "aaaaa": 3}


@pytest.mark.parametrize("words_per_pass", [1 << 24, 100])
def test_equals_comparing_all(spark, counts, words_per_pass):
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, near string")
    assert rows(spelling_variants(table.repartition(3), words_per_pass=words_per_pass)) == by_comparing_all(counts)


def test_words_of_texts(spark, odd_docs):
    found = {r.word: r.n for r in count_words(odd_docs).collect()}
    assert found["long"] == 30_000 and found["Ünï"] == 1  # only A-Z is lower-cased
    assert found["small"] == 3 and found["a"] == 4
    assert not any(c in w for w in found for c in " 12!中")


def test_empty_table(spark, no_docs):
    assert spelling_variants(count_words(no_docs)).collect() == []
