"""Mixing hits its targets; packed pieces give back every token once."""

import os
from collections import defaultdict

import numpy as np
import pytest

from reviewlake.llm.mixing import mix
from reviewlake.llm.packing import WordTokenizer, best_pattern, cut_documents, cutting_patterns, pack


def test_mix_of_odd_documents(spark, odd_docs, no_docs):
    rows = mix(odd_docs, [1, 2, 3]).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.size for r in rows if r.doc_id in (3, 4, 5, 6, 12)} == {3: 0, 4: 0, 5: 0, 6: 3, 12: 7}
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in rows)
    assert mix(no_docs, [1, 2, 3]).count() == 0


def test_targets_share_all_words_and_are_met(spark):
    sizes = {"a": 40, "b": 400, "c": 90, None: 300}
    made = [(n, s, "w " * (1 + n % 7)) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    rows = mix(spark.createDataFrame(made, "doc_id long, source string, text string"), [1, 2, 3]).collect()
    source, taken, target, size = dict((i, s) for i, s, _ in made), defaultdict(int), {}, {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    total = sum(size.values())
    # a is capped at three times its size; b, c and null (weight 1 again) share the rest 2 : 3 : 1, c capped too.
    rest = total - 3 * size["a"] - 3 * size["c"]
    assert target == pytest.approx({"a": 3 * size["a"], "c": 3 * size["c"], "b": rest * 2 / 3, None: rest / 3})
    assert all(abs(taken[s] - target[s]) <= 4 for s in sizes)
    again = mix(spark.createDataFrame(made, "doc_id long, source string, text string").repartition(5), [1, 2, 3])
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again.collect()}


def test_knapsack_and_patterns():
    values = np.array([0.1, 0.0, 0.7, 0.65])
    pattern = best_pattern(values, 7)
    assert pattern.tolist() == [1, 0, 2, 0]
    counts = np.random.default_rng(1).integers(0, 30, 32)
    plan = cutting_patterns(counts, 32)
    assert (sum(p * n for p, n in plan) == counts).all()
    assert all(p @ np.arange(1, 33) <= 32 for p, _ in plan)
    assert cutting_patterns(np.zeros(4, int), 4) == []


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path).tokenizer
    pieces = pack(cut_documents(odd_docs, path, capacity=512), capacity=512).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in pieces:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in odd_docs.select("doc_id", "text").collect():
        whole = [i for _, part in sorted(ids.pop(r.doc_id).items()) for i in part]
        assert whole == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    assert not ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert pack(cut_documents(no_docs, path)).count() == 0


def test_words_give_the_ids_of_the_whole_text():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["A|b | c  don't\n\n<|endoftext|> ΣΑΣ é x y\tz", "", "|", " \n", "it's 1234 --- ok"]
    assert [np.frombuffer(e, "<u4").tolist() for e in words.encode(texts)] == [
        words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
