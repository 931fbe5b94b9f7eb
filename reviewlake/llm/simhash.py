"""Near-duplicate texts by SimHash, with pigeonring candidate filtering.

A text's fingerprint has 64 bits, each the majority vote of that bit over the
hashes of the text's word shingles.  Two fingerprints link when they differ in
at most ``max_bits`` bits.

Candidates come from the pigeonring principle.  The 64 bits lie on a ring of m
segments.  If the whole ring differs in at most t bits, there is a segment from
which every chain of 1, 2, ..., m segments differs in at most 1, 2, ..., m
times t/m bits.  The first links of such a chain have a budget below one bit
and so must be equal: they form the join key.  The longer chains are checked
on the joined pair before the full distance.

Documents with one fingerprint are one node.  A join key shared by very many
fingerprints isn't paired up: each fingerprint is filed under its value with
each choice of ``max_bits`` free bits cleared, and linked to the least
fingerprint filed there.  Two fingerprints meet in such a file exactly when
they link, so this finds the same components with rows in proportion to the
group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.graph import connected_components
from reviewlake.session import checkpointed

ASCII_LOWER = bytes(range(256)).lower()
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:min(n, start + CHUNK) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) \
            if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_type: str = "long") -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""
    def run(batches):
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast(id_type).alias("doc_id"), "text").mapInArrow(
        run, f"doc_id {id_type}, fingerprint long")


class Ring:
    """The segments of a 64-bit ring and the bit masks of their chains."""

    def __init__(self, max_bits: int, segments: int):
        cuts = [round(k * 64 / segments) for k in range(segments + 1)]
        self.parts = [list(range(a, b)) for a, b in zip(cuts, cuts[1:])]
        self.max_bits, self.segments = max_bits, segments
        #: Links that must be equal: chains of this length have a budget under one bit.
        self.equal = max(n for n in range(segments) if n * max_bits < segments)
        if not self.equal:
            raise ValueError("more segments than differing bits are needed")

    def bits(self, start: int, length: int) -> list[int]:
        return [b for k in range(length) for b in self.parts[(start + k) % self.segments]]

    def mask(self, start: int, length: int) -> int:
        return signed(sum(1 << b for b in self.bits(start, length)))

    def budget(self, length: int) -> int:
        return length * self.max_bits // self.segments


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keys(prints: DataFrame, ring: Ring) -> DataFrame:
    at = [F.struct(F.lit(s).alias("start"),
                   F.col("fingerprint").bitwiseAND(F.lit(ring.mask(s, ring.equal))).alias("key"))
          for s in range(ring.segments)]
    return prints.select("fingerprint", F.inline(F.array(*at)))


def _chain_holds(differing: Column, ring: Ring) -> Column:
    """Whether every chain from the pair's common segment stays within its budget."""
    holds = F.lit(False)
    for s in range(ring.segments):
        chains = F.lit(True)
        for n in range(ring.equal + 1, ring.segments + 1):
            chains &= F.bit_count(differing.bitwiseAND(F.lit(ring.mask(s, n)))) <= ring.budget(n)
        holds = F.when(F.col("start") == s, chains).otherwise(holds)
    return holds


def links(prints: DataFrame, max_bits: int = 2, segments: int = 5, pair_up_to: int = 1000) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in ``fingerprint``.  Join keys with more
    than ``pair_up_to`` fingerprints take the route that lists no pairs; the
    components are the same either way.
    """
    ring = Ring(max_bits, segments)
    keys = checkpointed(_keys(prints, ring))
    crowded = checkpointed(keys.groupBy("start", "key").count().where(F.col("count") > pair_up_to))
    plain = keys.join(crowded, ["start", "key"], "left_anti")
    pairs = (plain.withColumnRenamed("fingerprint", "src")
             .join(plain.withColumnRenamed("fingerprint", "dst"), ["start", "key"])
             .where(F.col("src") < F.col("dst")))
    pairs = pairs.where(_chain_holds(F.col("src").bitwiseXOR(F.col("dst")), ring)).select("src", "dst")

    filed = []
    busy = keys.join(crowded, ["start", "key"], "left_semi")
    for s in range(ring.segments):
        free = ring.bits(s + ring.equal, ring.segments - ring.equal)
        masks = [signed(sum(1 << b for b in bits)) for bits in combinations(free, max_bits)] or [0]
        filed.append(busy.where(F.col("start") == s).select(
            "fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("cleared")))
    file = filed[0]
    for more in filed[1:]:
        file = file.unionByName(more)
    file = file.withColumn("rest", F.col("fingerprint").bitwiseAND(F.bitwise_not("cleared")))
    hubs = file.groupBy("cleared", "rest").agg(F.min("fingerprint").alias("dst"), F.count(F.lit(1)).alias("n"))
    stars = file.join(hubs.where("n > 1"), ["cleared", "rest"]).select(F.col("fingerprint").alias("src"), "dst")
    return pairs.unionByName(stars.where(F.col("src") != F.col("dst"))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_type: str = "long") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over links, the row's own
    included.  Texts that are null or hold no words have fingerprint 0 and
    link like any other.  Texts with fewer words than a shingle are one
    shingle.  Repeated rows get the same group; columns other than doc_id and
    text are ignored.  ``id_type`` is doc_id's type, any that has an order.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_type))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(nodes.select(F.col("fingerprint").alias("node")),
                                  links(nodes.select("fingerprint"), max_bits))
    members = checkpointed(nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = members.join(first, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
