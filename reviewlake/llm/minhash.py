"""Near-duplicate texts by MinHash, with an LSH forest for candidates.

A text's signature holds 60 values, each the least of its shingles' hashes under
another hash function; two texts agree in a value with a probability equal to
their Jaccard similarity.  The forest sorts the signatures in 20 orders, each of
which starts at other values.  In an order, similar texts share long prefixes
and so lie side by side.

Candidates come from regions: stretches of an order whose texts share their
first three values.  Each row of an order also carries a sketch, four bits of
every value, so a region tells which of its texts agree in enough values to be
near-duplicates at all; only those are read again.  A region of more than 2,000
texts lists neighbours in the order and is cut into the regions of one more value.

Rounds follow each other.  The first confirms each text's three closest
candidates, which joins most groups.  Later ones look at texts of different
groups only, so a region that has become one group costs nothing.  Where many
texts of a region are still apart, they meet in one block, to which each text is
sent once, not once for each pair.  Rounds end when one adds no link.

Two texts with a similarity of 0.8 share three values in at least one of 20
orders with a probability of 0.999999, and their sketches rule them out with one
of less than 0.00000001.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.graph import connected_components
from reviewlake.session import checkpointed, saved

ASCII_LOWER = bytes(range(256)).lower()
VALUES, ORDERS, FIRST_DEPTH, LAST_DEPTH = 60, 20, 3, 8
#: Pairs for each text that a region lists one by one; more of them meet in a block.
PAIRS_EACH = 4
#: The most texts that are compared with each other at once.
COMPARED = 2000
CLOSEST = 3
CHUNK = 1 << 12
#: Bits in one of Spark's bitmaps.
MAP_BITS = 8 * 4096
#: The probability with which sketches may rule out a pair that is just similar enough.
RULED_OUT = 1e-8

_draw = np.random.default_rng(20)
FACTORS = _draw.integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _draw.integers(0, 1 << 63, VALUES, np.uint64)


def shingles(text: str | None, words_each: int) -> set[bytes]:
    """The distinct word shingles; all words as one if there are fewer; none without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if len(words) <= words_each:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[k:] for k in range(words_each)))))


def signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), CHUNK):
        least = np.minimum(least, (hashes[at:at + CHUNK, None] * FACTORS + OFFSETS).min(axis=0))
    return (least >> np.uint64(16)).astype(">u2")


def sketch(values: np.ndarray) -> np.ndarray:
    """Four bits of every value, two values in a byte."""
    bits = (values & 15).astype(np.uint8)
    return bits[::2] << 4 | bits[1::2]


def least_agreement(percent: int) -> int:
    """In how many sketched values two texts agree at least if their similarity is ``percent`` %."""
    p = percent / 100 + (1 - percent / 100) / 16
    missed, k = (1 - p) ** VALUES, 0
    while k < VALUES and missed <= RULED_OUT:
        k += 1
        missed += comb(VALUES, k) * p ** k * (1 - p) ** (VALUES - k)
    return k


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, text_id, n_shingles, node, signature, sketch) of every row.

    node is a hash of the whole set, null without shingles: texts with the same
    set are one node.  doc_id and text_id find the text again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, nodes, prints, sketches = [], [], [], []
            for text in b.column("text"):
                found = shingles(text.as_py(), words_each)
                hashes = np.sort(np.array([xxhash.xxh3_64_intdigest(s) for s in found], np.uint64))
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if found else None)
                values = signature(hashes)
                prints.append(values.tobytes() if found else None)
                sketches.append(sketch(values).tobytes() if found else None)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_id", "n_shingles", "node", "signature", "sketch"])

    return _identified(docs).mapInArrow(
        run, "doc_id long, text_id long, n_shingles long, node long, signature binary, sketch binary")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")


def _bit(text_id: Column, maps: int) -> tuple[Column, Column]:
    """(map, bit in it) that stand for a text."""
    place = F.pmod(text_id, F.lit(maps * MAP_BITS))
    return F.floor(place / MAP_BITS), (place % MAP_BITS).cast("int")


def likely_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(doc_id, text_id, text) of all texts of ``nodes`` (doc_id, text_id) and of some 3 % of the others.

    Few texts have candidates, so most others are left out before texts are
    moved.  Bitmaps of four bytes for each wanted text tell them apart.
    """
    maps = 1 + nodes.count() * 32 // MAP_BITS
    at, bit = _bit(F.col("text_id"), maps)
    marks = nodes.select(at.alias("map"), bit.cast("long").alias("bit")).groupBy("map").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return _identified(docs).join(F.broadcast(marks), (at == F.col("map")) & (F.getbit(byte, bit % 8) == 1), "left_semi")


# -- candidates -------------------------------------------------------------------

def alike(sketches: np.ndarray, groups: np.ndarray, least: int) -> tuple:
    """(row, row, agreement) of the pairs from different groups that agree in ``least`` values or more."""
    found, step = [], max(1, (1 << 22) // sketches.size)
    for at in range(0, len(groups), step):
        agreement = (sketches[at:at + step, None] == sketches).sum(axis=2)
        a, b = np.nonzero(np.triu((agreement >= least) & (groups[at:at + step, None] != groups), at + 1))
        found.append((a + at, b, agreement[a, b]))
    return tuple(map(np.concatenate, zip(*found)))


def regions(prefixes: np.ndarray, orders: np.ndarray, groups: np.ndarray, sketches: np.ndarray,
            least: int) -> Iterator[tuple]:
    """(rows in the region, row, row, agreement) for each region of several groups among sorted prefixes."""
    shared = np.cumprod(prefixes[1:] == prefixes[:-1], axis=1).sum(axis=1) * (orders[1:] == orders[:-1])
    ends = np.flatnonzero(np.append(shared, 0) < FIRST_DEPTH) + 1
    starts = np.append(0, ends[:-1])
    several = ends - starts > 1
    left = [(s, e, FIRST_DEPTH) for s, e in zip(starts[several], ends[several])]
    while left:
        start, end, depth = left.pop()
        here, n = groups[start:end], end - start
        if (here == here[0]).all():
            continue
        if n <= COMPARED:
            a, b, agreement = alike(sketches[start:end], here, least)
            yield n, start + a, start + b, agreement
            continue
        side = np.flatnonzero(here[1:] != here[:-1]) + start
        agreement = (sketches[side] == sketches[side + 1]).sum(axis=1)
        near = agreement >= least
        yield n, side[near], side[near] + 1, agreement[near]
        if depth < LAST_DEPTH:
            cuts = [start, *(np.flatnonzero(shared[start:end - 1] == depth) + start + 1), end]
            left += [(s, e, depth + 1) for s, e in zip(cuts, cuts[1:]) if e - s > 1]


def region_pairs(prefixes: np.ndarray, orders: np.ndarray, groups: np.ndarray,
                 sketches: np.ndarray | None = None, least: int = 0) -> Iterator[tuple]:
    """(row, row, agreement) of each row's closest candidates in its regions; prefixes serve for missing sketches."""
    for n, a, b, agreement in regions(prefixes, orders, groups, prefixes if sketches is None else sketches, least):
        if len(a) > CLOSEST * n:
            ends = np.concatenate([a, b])
            ranked = np.lexsort((-np.tile(agreement, 2), ends))
            rank = np.arange(len(ranked)) - np.searchsorted(ends[ranked], ends[ranked])
            top = np.unique(ranked[rank < CLOSEST] % len(a))
            a, b, agreement = a[top], b[top], agreement[top]
        yield a, b, agreement


def region_blocks(prefixes: np.ndarray, orders: np.ndarray, groups: np.ndarray, sketches: np.ndarray,
                  least: int, nodes: np.ndarray) -> Iterator[tuple]:
    """(block, row, late) for texts to compare: in a block, those that are not late meet all others.

    A few pairs are compared in a block for each text that has many candidates.
    More pairs share one block, in which the largest group is late.
    """
    for n, a, b, _ in regions(prefixes, orders, groups, sketches, least):
        if not len(a):
            continue
        if len(a) <= PAIRS_EACH * n:
            first = a.min()
            pairs = np.bincount(np.concatenate([a, b]) - first)
            more = pairs[b - first] - pairs[a - first]
            swap = (more > 0) | (more == 0) & (nodes[b] < nodes[a])
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            yield np.tile(nodes[a], 2), np.concatenate([a, b]), np.repeat([False, True], len(a))
        else:
            rows = np.union1d(a, b)
            kinds, kind, sizes = np.unique(groups[rows], return_inverse=True, return_counts=True)
            yield np.full(len(rows), np.bitwise_xor.reduce(nodes[rows])), rows, kind == sizes.argmax()


def in_orders(nodes: DataFrame, list_rows, schema: str) -> DataFrame:
    """``list_rows`` over each part of the sorted orders of ``nodes`` (node, signature, sketch, group)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        prefixes = np.frombuffer(b"".join(table.column("prefix").to_pylist()), ">u2").reshape(-1, LAST_DEPTH)
        packed = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES // 2)
        order, node, group = (table.column(c).to_numpy() for c in ("order", "node", "group"))
        found = list(list_rows(prefixes, order, group, np.hstack([packed >> 4, packed & 15]), node))
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(np.concatenate, zip(*found)))))

    names = [column.split()[0] for column in schema.split(", ")]
    step, width = 2 * VALUES // ORDERS, 2 * LAST_DEPTH
    ring = F.concat("signature", F.substring("signature", 1, width))
    rows = nodes.select("node", "group", "sketch", F.posexplode(F.array(
        *(F.substring(ring, 1 + step * k, width) for k in range(ORDERS)))).alias("order", "prefix"))
    return (rows.select("order", "prefix", "sketch", "node", "group")
            .repartitionByRange("order", F.substring("prefix", 1, 2 * FIRST_DEPTH))
            .sortWithinPartitions("order", "prefix").mapInArrow(run, schema))


def closest(nodes: DataFrame, least: int) -> DataFrame:
    """(block, node, group, late) for each text and the candidates that agree with it in most values."""
    def pairs(prefixes, orders, groups, sketches, node):
        for a, b, agreement in region_pairs(prefixes, orders, groups, sketches, least):
            yield np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), agreement

    found = in_orders(nodes, pairs, "a long, b long, agreement long").distinct()
    both = found.select("a", "b", "agreement", F.explode(F.array("a", "b")).alias("node"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("agreement"), F.xxhash64("a", "b")))
    kept = both.withColumn("rank", rank).where(F.col("rank") <= CLOSEST).select("a", "b").distinct()
    return kept.select(F.col("a").alias("block"), F.explode(F.array("a", "b")).alias("node")).distinct().select(
        "block", "node", F.col("node").alias("group"), (F.col("block") != F.col("node")).alias("late"))


def across(nodes: DataFrame, least: int) -> DataFrame:
    """(block, node, group, late) for the candidates from different groups."""
    def blocks(prefixes, orders, groups, sketches, node):
        for block, row, late in region_blocks(prefixes, orders, groups, sketches, least, node):
            yield block, node[row], groups[row], late

    return in_orders(nodes, blocks, "block long, node long, group long, late boolean").distinct()


def confirmed(blocks: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links (src, dst) that join all groups of a block with similar enough texts; ``texts`` has node and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            src, dst = [], []
            for block, node, group, late, text in zip(*(batch.column(c).to_pylist() for c in (
                    "block", "node", "group", "late", "text"))):
                if block != current:
                    current, early, sizes, holders, joined = block, [], [], {}, {}
                found = shingles(text, words_each)
                held = np.frombuffer(b"".join(holders[s] for s in found if s in holders), np.int32)
                both = np.bincount(held, minlength=len(early))
                for k in np.flatnonzero(100 * both >= percent * (np.array(sizes, int) + len(found) - both)):
                    ends = [early[k][1], group]
                    for i in (0, 1):
                        while ends[i] in joined:
                            ends[i] = joined[ends[i]]
                    if ends[0] != ends[1]:
                        joined[ends[0]] = ends[1]
                        src.append(early[k][0])
                        dst.append(node)
                if not late:
                    for s in found:
                        holders.setdefault(s, array("i")).append(len(early))
                    early.append((node, group))
                    sizes.append(len(found))
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return (blocks.join(texts, "node").select("block", "late", "node", "group", "text").repartition("block")
            .sortWithinPartitions("block", "late", "node").mapInArrow(run, "src long, dst long").distinct())


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, group) after joining the groups at both ends of each link."""
    def end(c: str) -> DataFrame:
        return groups.select(F.col("node").alias(c), F.col("group").alias(f"{c}_group"))

    edges = saved(links.join(end("src"), "src").join(end("dst"), "dst").select(
        F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct())
    joined = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    onward = joined.select(F.col("node").alias("group"), "component")
    return saved(groups.join(onward, "group", "left").select("node", F.coalesce("component", "group").alias("group")))


def link_groups(docs: DataFrame, prints: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(node, group) of all nodes that have a candidate."""
    least = least_agreement(percent)
    nodes = saved(prints.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_id", "signature", "sketch")).alias("at")).select(
        "node", "at.*", F.col("node").alias("group")))
    fresh = saved(closest(nodes, least))
    nodes = saved(nodes.join(fresh.select("node").distinct(), "node").drop("group"))
    known = likely_texts(docs, nodes).alias("d").join(
        nodes.select("node", "doc_id", "text_id").alias("n"),
        F.col("d.text_id").eqNullSafe(F.col("n.text_id")) & F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")))
    texts = saved(known.select("n.node", "d.text"))
    groups, tested = nodes.select("node", F.col("node").alias("group")), None
    while True:
        links = saved(confirmed(fresh, texts, words_each, percent))
        if not links.isEmpty():
            groups = merged(groups, links)
        elif tested is not None:
            return groups
        met = saved(across(nodes.join(groups, "node"), least))
        late = met.where("late")
        if tested is not None:
            late = saved(late.join(tested, ["block", "node"], "left_anti"))
        fresh = met.where("NOT late").join(late.select("block").distinct(), "block", "left_semi").unionByName(late)
        now = fresh.select("block", "node")
        tested = now if tested is None else tested.unionByName(now)


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts link if their sets of ``words_each``-word shingles have at least
    ``percent`` % in common.  component_id is the smallest doc_id reachable over
    links, the row's own included, and that row is kept.

    - A text with fewer words is one shingle.  A null text or one without words
      has none, links with nothing and is its own component.
    - Repeated rows get the same result.  A null doc_id is never a component_id
      unless no text of the group has an id; then all its rows are kept.
    - Columns other than doc_id and text are ignored.  An empty table gives no row.
    """
    prints = checkpointed(signatures(docs, words_each))
    groups = link_groups(docs, prints, words_each, percent)
    rows = prints.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    out = rows.join(least.where("n > 1").select("group", "least"), "group", "left")
    component = F.coalesce("least", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
