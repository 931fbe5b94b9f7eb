"""Packing documents into training sequences by cutting-stock column generation.

Documents become token ids and are cut into full sequences and one remainder
each.  Only the remainders have to share sequences.  Their lengths, in steps of
``capacity / CLASSES`` tokens, give a histogram of bounded size, and the
cutting-stock problem over it is solved on the Spark driver: a linear program over
patterns (which lengths fill one sequence), where knapsack dynamic programming
prices new patterns until none improves the solution.  Pattern counts are
rounded down and what is left over is packed by first fit.

A solution says how many sequences follow each pattern, not which documents
they hold.  Remainders are therefore ranked within their length class, and a
document's rank decides its pattern, sequence and place.  That look-up needs one
row per class and pattern, whatever the number of documents.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import checkpointed

CLASSES = 256
#: The linear program ends once its solution is proven to be this near the best one.
TOLERANCE = 5e-3
#: Words that a Python worker remembers the ids of at most, and the marks that tell it which words recur.
REMEMBERED, SEEN_MARKS = 1 << 18, 1 << 23
#: A character that is one token of its own, and the number of words tokenized in one call.
MARK, TOGETHER = "|", 64


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that treats white-space separated words apart.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    word that recurs is remembered instead of being tokenized at every occurrence.
    Most distinct words of a corpus occur once, so a word is remembered from its
    second appearance on; that keeps a worker's memory small for as long as it lives.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.seen = bytearray(SEEN_MARKS)
        self.mark = self._ids(MARK)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _tokenize(self, words: list[str]) -> dict[str, bytes]:
        """Many words make one text, with a mark between them that none of them contains."""
        found = {w: self._ids(w).tobytes() for w in words if MARK in w}
        plain = [w for w in words if MARK not in w]
        groups = [plain[at:at + TOGETHER] for at in range(0, len(plain), TOGETHER)]
        encoded = self.tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded):
            ids = np.array(e.ids, "<u4")
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)], strict=True):
                found[word] = raw[4 * start:4 * end]
                start = end + 1
        return found

    def _remember(self, new: dict[str, bytes]) -> None:
        """Keep the words that an earlier call had too, as far as a mark shared by few words can tell."""
        for word, ids in new.items():
            mark = hash(word) % SEEN_MARKS
            if self.seen[mark] and len(self.known) < REMEMBERED:
                self.known[word] = ids
            self.seen[mark] = 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = self._tokenize(list({w for words in split for w in words} - self.known.keys()))
        encoded = [b"".join([self.known.get(w) or new.get(w, b"") for w in words]) for words in split]
        self._remember(new)
        return encoded


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer per path and Python worker, kept from task to task."""
    return WordTokenizer(path)


PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of every document and a final ``end_id``, cut every ``capacity`` tokens.

    Uses doc_id and text; other columns are ignored.  One row per piece:
    doc_id, start (ids before it), length, doc_tokens and ids (packed as
    little-endian unsigned 32-bit integers).  A null or blank text is ``end_id`` alone.
    """
    def run(batches):
        tokenizer, last = tokenizer_at(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                encoded = tokenizer.encode([t or "" for t in part.column("text").to_pylist()])
                out = {"doc_id": [], "start": [], "length": [], "doc_tokens": [], "ids": []}
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += last
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        for k, v in zip(out, (doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece)):
                            out[k].append(v)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of items of sizes 1, 2, ... that fits ``capacity`` (knapsack)."""
    best, item = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        n = min(room, len(values))
        worth = values[:n] + best[room - n:room][::-1]
        k = int(worth.argmax())
        if worth[k] > best[room - 1]:
            best[room], item[room] = worth[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), int), capacity
    while room > 0:
        pattern[item[room] - 1] += item[room] > 0
        room -= max(item[room], 1)
    return pattern


def cutting_patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, how many sequences follow it) that place ``counts[k]`` items of size k + 1 each.

    The revised simplex method starts from one pattern per size.  Each step
    prices the sizes by the current basis, looks for the pattern worth most at
    these prices, and exchanges it for the pattern that runs out first.
    """
    present = np.flatnonzero(counts)
    if not len(present):
        return []
    patterns = np.diag((capacity // (present + 1)).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    need, bound = counts[present].astype(float), 0.0
    for _ in range(40 * len(present)):
        prices = inverse.sum(axis=0)
        values = np.zeros(len(counts))
        values[present] = np.maximum(prices, 0)
        column = best_pattern(values, capacity)[present]
        use, move = (inverse * need).sum(axis=1), (inverse * column).sum(axis=1)
        # No solution needs fewer sequences than this one divided by the best pattern's worth.
        bound = max(bound, use.sum() / max(column @ prices, 1.0))
        if use.sum() <= bound * (1 + TOLERANCE):
            break
        ratio = np.where(move > 1e-12, use / np.where(move > 1e-12, move, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = column
        pivot = inverse[out] / move[out]
        inverse -= np.outer(move, pivot)
        inverse[out] = pivot
    plan, left = [], counts.astype(int).copy()
    for pattern, times in zip(patterns.T, np.floor(np.maximum((inverse * need).sum(axis=1), 0) + 1e-9)):
        whole = np.zeros(len(counts), int)
        whole[present] = pattern
        used = whole > 0
        times = int(min(times, (left[used] // whole[used]).min()))
        if times:
            plan.append((whole, times))
            left -= whole * times
    return plan + first_fit(left, capacity)


def first_fit(left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fill sequences with the largest sizes that still fit, as often as the same filling repeats."""
    plan, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(left), int), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // (k + 1))
            room -= pattern[k] * (k + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def slots(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """(size class, first rank, items per sequence, first sequence, first slot) of each pattern's share."""
    rank, sequence, out = {}, 0, []
    for pattern, times in plan:
        slot = 0
        for k in np.flatnonzero(pattern):
            each, k = int(pattern[k]), int(k)
            out.append((k, rank.get(k, 0), each, sequence, slot))
            rank[k] = rank.get(k, 0) + each * times
            slot += each
        sequence += times
    return out


def ranked(rows: DataFrame, group: str, rows_per_part: int = 100_000) -> DataFrame:
    """Add ``rank``, counting from 0 within each ``group``, without gathering a group in one task.

    Groups are split into parts by hash; a part's rows are numbered in its own
    task, from the number of rows in the parts before it.
    """
    parts = max(1, -(-rows.count() // rows_per_part))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    within = F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))
    before = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_part", F.coalesce(within, F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy("doc_id", "start")) - 1
    return rows.withColumn("_own", own).join(before, [group, "_part"]).withColumn(
        "rank", F.col("_before") + F.col("_own")).drop("_part", "_own", "_before")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of documents (doc_id, start, length, ...).

    Every piece lies in one sequence, and a sequence's pieces follow each other
    without gaps from offset 0.  Full pieces are sequences of their own.  Keep
    large columns out of ``pieces``: join them back by doc_id and start.
    Rows that repeat doc_id and start are packed as pieces of their own.
    """
    pieces = checkpointed(pieces)
    step = -(-capacity // CLASSES)
    size = F.ceil(F.col("length") / step).cast("int") - 1
    shared = checkpointed(ranked(pieces.where(F.col("length") < capacity).withColumn("_size", size), "_size"))
    counts = np.zeros(CLASSES, int)
    for r in shared.groupBy("_size").count().collect():
        counts[r["_size"]] = r["count"]
    plan = cutting_patterns(counts, capacity // step)
    spark = pieces.sparkSession
    table = spark.createDataFrame(slots(plan), "_size int, _from long, _each long, _seq long, _slot long")
    by_size = table.groupBy("_size").agg(F.sort_array(F.collect_list(
        F.struct("_from", "_each", "_seq", "_slot"))).alias("_shares"))
    # One row per size class, each with a share per pattern at most: small whatever the input.
    mine = F.element_at(F.filter("_shares", lambda s: s["_from"] <= F.col("rank")), -1)
    placed = shared.join(F.broadcast(by_size), "_size").withColumn("_at", mine).withColumn(
        "_nth", F.col("rank") - F.col("_at._from")).withColumns({
            "sequence_id": F.col("_at._seq") + F.floor(F.col("_nth") / F.col("_at._each")),
            "_slot": F.col("_at._slot") + F.col("_nth") % F.col("_at._each")})
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1))
    placed = placed.withColumn("offset", F.coalesce(before, F.lit(0)).cast("long"))
    full = ranked(pieces.where(F.col("length") == capacity).withColumn("_size", F.lit(0)), "_size").withColumns({
        "sequence_id": F.col("rank") + sum(times for _, times in plan), "offset": F.lit(0).cast("long")})
    columns = [*pieces.columns, "sequence_id", "offset"]
    return placed.select(columns).unionByName(full.select(columns))
