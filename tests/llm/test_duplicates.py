"""Exact, near and passage duplicates against brute force on small documents."""

import hashlib
import random

import xxhash

from reviewlake.llm.exact_dedup import DigestIndex, dedup_batch
from reviewlake.llm.repeats import remove_repeats
from reviewlake.llm.simhash import fingerprint, links, near_duplicate_groups
from reviewlake.session import work_path


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_exact_dedup_matches_brute_force_and_remembers(spark, odd_docs):
    index = DigestIndex(spark, work_path(spark, "test-index"), buckets=4)
    texts = _texts(odd_docs)
    for _ in range(2):  # a second run finds every text in the index and decides alike
        rows = dedup_batch(odd_docs, index).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = [i for i, t in texts.items() if t == texts[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
            assert bytes(r.digest) == hashlib.sha256(texts[r.doc_id].encode()).digest()
    late = spark.createDataFrame([(99, "word"), (98, "unseen")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in dedup_batch(late, index).collect()} == {99: False, 98: True}


def test_empty_tables_give_no_rows(spark, no_docs):
    assert dedup_batch(no_docs, DigestIndex(spark, work_path(spark, "test-index"))).count() == 0
    assert near_duplicate_groups(no_docs).count() == 0
    assert remove_repeats(no_docs).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the Cat sat on the cat sat on".lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("the Cat\tsat on the cat\nsat on", 3) % (1 << 64) == expected
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def _components(values, near):
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if near(a, b):
                parent[find(a)] = find(b)
    groups = {}
    for v in values:
        groups.setdefault(find(v), set()).add(v)
    return {frozenset(g) for g in groups.values()}


def test_links_connect_all_fingerprints_within_reach(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(63) for _ in range(30)}
    for v in list(values):
        for _ in range(6):  # variants up to four bits away: some link, some only through others
            for b in draw.sample(range(63), draw.randint(1, 4)):
                v ^= 1 << b
            values.add(v)
    expected = _components(values, lambda a, b: (a ^ b).bit_count() <= 2)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for pair_up_to in (1000, 1):  # all keys by pairs; all shared keys without pairs
        edges = {(r.src, r.dst) for r in links(prints, 2, pair_up_to=pair_up_to).collect()}
        assert all((a ^ b).bit_count() <= 2 for a, b in edges)
        assert _components(values, lambda a, b: (a, b) in edges) == expected


def test_near_duplicate_groups_of_odd_documents(odd_docs):
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(odd_docs).collect()}
    assert groups[1] == groups[2] == groups[10] and groups[1][1] == 1  # case is ignored
    assert groups[3] == groups[4] == groups[5] == (0, 3)


def test_repeats_match_brute_force(spark, odd_docs):
    draw = random.Random(3)
    shared = ["".join(draw.choice("abc de") for _ in range(n)) for n in (49, 50, 51, 90, 400)]
    made = [(100 + n, "".join(draw.choice([*shared, "é", "x" * 70, str(draw.random())]) for _ in range(6)))
            for n in range(40)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    seen = {}
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for doc_id, text in sorted(_texts(docs).items()):
        raw = text.encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], doc_id) < doc_id:
                gone[k:k + 50] = b"\1" * 50
        r = found.pop(doc_id)
        assert bytes(r.kept) == bytes(c for c, g in zip(raw, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))))
    assert not found


def test_different_endings_of_one_passage_are_no_repeats(spark):
    passage = "Forty-three characters that many texts share"[:43]
    texts = spark.range(300_000).selectExpr("id doc_id", f"concat('{passage}', lpad(id * 33, 7, '0')) text")
    assert remove_repeats(texts).where("n_removed > 0").count() == 0


def test_repeats_are_cut_from_their_own_row_only(spark):
    passage = "A passage of more than fifty bytes that the first document has, too."
    clean = ["Nothing in this text stands anywhere else, so all of it has to stay. " + x for x in ("", "And more.")]
    rows = [(1, passage), (None, passage + "x"), (None, clean[0][::-1]), (7, clean[0]), (7, passage + "y"),
            (7, passage + "y"), (None, clean[1][::-1].upper()), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeats(docs).collect()))
    assert kept == sorted((i or 0, (t or "").replace(passage, "" if i != 1 else passage)) for i, t in rows)


def test_index_opened_with_another_bucket_count_knows_its_texts(spark):
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(200)], "doc_id long, text string")
    path = work_path(spark, "test-index")
    first = DigestIndex(spark, path, buckets=4)
    assert dedup_batch(docs, first).where("kept").count() == 200
    spark.sql(f"DROP TABLE {first.table}")  # as in a new session; the files stay
    again = DigestIndex(spark, path, buckets=16)
    later = docs.withColumn("doc_id", docs.doc_id + 1000)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert again.buckets == 4 and dedup_batch(later, again).where("kept").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert again.read().count() == 200
