"""Graph grouping against union-find / all-pairs Python, sketches against exact values."""

import os
import re
from collections import Counter, defaultdict

import pytest

from reviewlake.plans import graphs, ingest_sql
from tests.oracle import duck


def _gated(folder):
    return duck(folder).execute("WITH" + ingest_sql.GATED_CTE + " SELECT * FROM gated").df()


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reviewer_product_components(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    g = _gated(folder)
    uf = UnionFind()
    for r in g.itertuples():
        uf.find(("p", r.platform, int(r.item_id)))
        name = r.reviewer_name.strip(" ") if r.reviewer_name is not None else None
        if name is None or name == "anon" or "*" in name:
            continue
        uf.union(("p", r.platform, int(r.item_id)), ("r", r.platform, name))
    members = defaultdict(list)
    for node in list(uf.parent):
        members[uf.find(node)].append(node)
    want = []
    for nodes in members.values():
        prods = [n for n in nodes if n[0] == "p"]
        revs = [n for n in nodes if n[0] == "r"]
        least = min(p[2] for p in prods)
        for p in prods:
            want.append((p[1], p[2], least, len(prods), len(revs)))
    got = [tuple(r) for r in graphs.reviewer_product_components(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _norm(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def _shingles(t):
    w = t.split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicate_groups(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    g = _gated(folder)
    counts = Counter(_norm(c) for c in g["comment"])
    texts = sorted(t for t in counts if len(t.split(" ")) >= 5)
    sets = {t: _shingles(t) for t in texts}
    by_size = sorted(texts, key=lambda t: len(sets[t]))
    uf = UnionFind()
    for i, a in enumerate(by_size):
        sa = sets[a]
        for b in by_size[i + 1:]:
            sb = sets[b]
            if len(sb) * 0.8 > len(sa):
                break
            inter = len(sa & sb)
            if inter >= 0.8 * (len(sa) + len(sb) - inter):
                uf.union(a, b)
    groups = defaultdict(list)
    for t in list(uf.parent):
        groups[uf.find(t)].append(t)
    want = sorted((t, min(m), len(m), counts[t]) for m in groups.values() if len(m) >= 2 for t in m)
    got = sorted(tuple(r) for r in graphs.near_duplicate_comment_groups(spark, folder).collect())
    assert got == want


def test_near_duplicates_are_found_without_sorting_texts(spark, monkeypatch):
    """A sort would send samples of whole texts to the driver.  The reviews are made up for the test."""
    from reviewlake.operators.similarity import near_duplicate_comment_groups

    words = [f"w{n}" for n in range(30)]
    long, near, other = " ".join(words), " ".join([*words[:-1], "a"]), "quite another text about one cream"
    rows = spark.createDataFrame([(long,), (long.upper(),), (near,), (other,)], "comment string")
    monkeypatch.setattr(type(rows), "orderBy", lambda *a, **k: (_ for _ in ()).throw(AssertionError("texts were sorted")))
    found = {tuple(r) for r in near_duplicate_comment_groups(rows).collect()}
    assert found == {(long, near, 2, 2), (near, near, 2, 1)}
