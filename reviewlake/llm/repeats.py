r"""Removal of passages that an earlier document has, by prefix-free parsing.

Every byte that a ``WIDTH``-byte string covers is removed if the string also
starts in a document with a smaller doc_id.  Suffixes of the whole corpus would
have to be sorted for that; parsing makes it a matter of phrases:

1. *Parse.*  A rolling hash of 16 bytes is taken at each position.  The least
   hash within a string is its trigger, so equal strings have equal triggers
   wherever they stand.  Neighbouring strings with one trigger form a phrase.
2. *Dictionary.*  Equal phrases meet in one group, by trigger.  All but those of
   the first document are repeats as a whole.  Repetitive text collapses here.
3. *Within the dictionary.*  Different phrases with one trigger may still share
   strings.  Such a string reaches 16 bytes or more beyond the trigger on one
   side at least, so only phrases that agree there are compared string by
   string, in the same way.

Hashes and positions travel as packed columns, and each task drops what it can
decide alone before it sends anything: however common a passage is, a task
sends it once.  Four hashes stand for a phrase or string: of the trigger, of the
bytes before and after it, and of the whole.  The last has 64 bits, as it alone
tells apart the many texts that may follow one widely shared passage.

Places belong to a row; the doc_id only says which document is earlier.  A row is
known by its doc_id if all have their own, which packs best, and otherwise by a
hash of doc_id and text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import checkpointed

WIDTH, GRAM = 50, 16
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
BASE = 0xD6E8FEB86659FD93
#: Bytes parsed at once, and phrases a task gathers before it compares and sends them.
PARSED_TOGETHER, SENT_TOGETHER = 1 << 19, 1 << 20
BYTES_PER_PART, BYTES_PER_BUCKET = 12 << 20, 6 << 20
FIELDS = (("trigger", "<u4"), ("content", "<u8"), ("left", "<u2"), ("right", "<u2"),
          ("doc", "<i8"), ("row", "<i8"), ("start", "<u4"), ("count", "<u4"))
PLACES = FIELDS[5:]
#: Side hashes: no string of the phrase reaches that far; the trigger occurs more than once.
SHORT, REPEATED = 0, 0xFFFF
MESSAGE = "to int, kind string, records binary"
SCHEMA = pa.schema([("to", pa.int32()), ("kind", pa.string()), ("records", pa.binary())])
LAST_ID = (1 << 63) - 1


def pack(columns: dict[str, np.ndarray], fields, rows) -> bytes:
    """The columns one after another, all first bytes of a column before all second bytes."""
    planes = [columns[name][rows].astype(kind).view(np.uint8).reshape(len(rows), -1).T.tobytes()
              for name, kind in fields]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(parts: list[bytes], fields) -> dict[str, np.ndarray]:
    """The columns of several packed pieces, one after another."""
    width = sum(np.dtype(kind).itemsize for _, kind in fields)
    out = {name: [np.zeros(0, kind)] for name, kind in fields}
    for part in parts:
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(part), np.uint8).reshape(width, -1)
        at = 0
        for name, kind in fields:
            size = np.dtype(kind).itemsize
            out[name].append(planes[at:at + size].T.copy().view(kind).ravel())
            at += size
    return {name: np.concatenate(columns) for name, columns in out.items()}


class Powers:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


POWERS = Powers()


class Parsed:
    """Triggers and phrases of several texts laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.offsets = np.cumsum([0] + [len(t) for t in texts])
        raw = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
        self.strings = max(0, len(raw) - WIDTH + 1)
        if not self.strings:
            return
        for k in (1, 2, 4):
            raw = raw[:-k] | raw[k:] << np.uint64(8 * k)
        a, b, c = MULTIPLIERS
        grams = (raw[:-8] * a) ^ (raw[8:] + b) * c
        grams ^= grams >> np.uint64(29)
        grams *= b
        grams ^= grams >> np.uint64(32)
        least = grams
        for k in (1, 2, 4, 8, 16):
            least = np.minimum(least[:-k], least[k:])
        rest = WIDTH - GRAM + 1 - 32
        self.triggers = np.minimum(least[:-rest], least[rest:])
        self.grams = grams
        up, self.down = POWERS.upto(len(grams) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * up[:len(grams)])])
        self.whole = np.zeros(self.strings, bool)
        for start, end in zip(self.offsets, self.offsets[1:]):
            self.whole[start:max(start, end - WIDTH + 1)] = True

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """First string and number of strings of each phrase."""
        t, w = self.triggers, self.whole
        first = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (w[1:] != w[:-1])))
        count = np.diff(np.append(first, self.strings))
        return first[w[first]], count[w[first]]

    def records(self, first: np.ndarray, count, docs: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Hashes and places of the ranges of ``count`` strings from ``first`` on."""
        count = np.broadcast_to(count, first.shape)
        end = first + count + WIDTH - 1 - GRAM
        content = (self.sums[end + 1] - self.sums[first]) * self.down[first]
        trigger = self.triggers[first]
        reach = first[:, None] + np.arange(WIDTH - GRAM + 1)
        at = first + (self.grams[reach] == trigger[:, None]).argmax(axis=1)
        repeated = at < first + count - 1

        def side(gram: np.ndarray, exists: np.ndarray) -> np.ndarray:
            code = self.grams[np.clip(gram, 0, len(self.grams) - 1)] % np.uint64(REPEATED - 1) + np.uint64(1)
            return np.where(repeated, REPEATED, np.where(exists, code, SHORT))

        text = np.searchsorted(self.offsets, first, side="right") - 1
        return {"trigger": (trigger * MULTIPLIERS[1]) >> np.uint64(32), "content": content,
                "left": side(at - GRAM, at - GRAM >= first), "right": side(at + GRAM, at + GRAM <= end),
                "doc": docs[text], "row": rows[text], "start": first - self.offsets[text], "count": count}


def joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([p[name] for p in parts]) for name, _ in FIELDS}


def compare(r: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which records an earlier document has too, and which of the others may share strings."""
    n = len(r["doc"])
    later, contested = np.zeros(n, bool), np.zeros(n, bool)
    if not n:
        return later, contested
    trigger, left, right = (r[k].astype(np.uint64) for k in ("trigger", "left", "right"))
    content, around = r["content"], trigger << np.uint64(32) | left << np.uint64(16) | right
    order = np.lexsort((around, content))
    new = np.append(True, (np.diff(content[order]) != 0) | (np.diff(around[order]) != 0))
    phrase, heads = np.cumsum(new) - 1, order[new]
    doc = r["doc"][order]
    first = np.minimum.reduceat(doc, np.flatnonzero(new))[phrase]
    later[order] = doc > first

    def shared(key: np.ndarray) -> np.ndarray:
        _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
        return times[inverse] > 1

    trigger, left, right = trigger[heads], left[heads], right[heads]
    sixteen = np.uint64(16)
    mixed = shared(trigger) & np.isin(trigger, trigger[left == REPEATED])
    alike = mixed | (shared(trigger << sixteen | left) & (left != SHORT)) | (
        shared(trigger << sixteen | right) & (right != SHORT))
    contested[order] = alike[phrase] & (doc == first)
    return later, contested


def messages(r: dict[str, np.ndarray], chosen: np.ndarray, kind: str, fields, address: np.ndarray):
    """The chosen records, packed by address."""
    rows = np.flatnonzero(chosen)
    rows = rows[np.argsort(address[rows], kind="stable")]
    for part in np.split(rows, np.flatnonzero(np.diff(address[rows])) + 1):
        if len(part):
            yield int(address[part[0]]), kind, pack(r, fields, part)


def table(rows) -> pa.Table:
    to, kind, records = ([*c] for c in zip(*rows)) if (rows := list(rows)) else ([], [], [])
    return pa.table({"to": pa.array(to, pa.int32()), "kind": kind, "records": pa.array(records, pa.binary())},
                    schema=SCHEMA)


def send(r: dict[str, np.ndarray], parts: int, buckets: int):
    """Repeats found here go on to their documents' part, the others to be compared by trigger."""
    later, _ = compare(r)
    bucket = r["trigger"].astype(np.int64) % buckets
    yield from messages(r, later, "found", PLACES, r["row"] % parts)
    yield from messages(r, ~later, "ask", FIELDS, bucket)


def decide(received: pa.Table, parts: int) -> pa.Table:
    """Compare what all tasks sent for one bucket of triggers; answers go to the documents' parts."""
    kinds, raw = received.column("kind").to_pylist(), received.column("records").to_pylist()
    r = unpack([x for k, x in zip(kinds, raw) if k == "ask"], FIELDS)
    later, contested = compare(r)
    passed = unpack([x for k, x in zip(kinds, raw) if k == "found"], PLACES)
    return table([*messages(passed, np.ones(len(passed["row"]), bool), "found", PLACES, passed["row"] % parts),
                  *messages(r, later, "found", PLACES, r["row"] % parts),
                  *messages(r, contested, "contested", PLACES, r["row"] % parts)])


def texts_of(t: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids, a missing one as the largest, rows and texts."""
    return (t.column("doc_id").fill_null(LAST_ID).to_numpy(), t.column("row").to_numpy(),
            [x or b"" for x in t.column("text").to_pylist()])


def places_of(t: pa.Table) -> dict[str, np.ndarray]:
    """The places received, ordered by row; those that equal rows have in common only once."""
    places = unpack(t.column("records").to_pylist(), PLACES)
    order = np.lexsort((places["count"], places["start"], places["row"]))
    places = {k: v[order] for k, v in places.items()}
    new = np.ones(len(order), bool)
    new[1:] = np.any([v[1:] != v[:-1] for v in places.values()], axis=0)
    return {k: v[new] for k, v in places.items()}


def in_groups(docs: np.ndarray, rows: np.ndarray, texts: list[bytes]):
    """Documents a few at a time, so that the arrays of a parse stay small."""
    at = size = 0
    for n, t in enumerate(texts):
        size += len(t)
        if size >= PARSED_TOGETHER or n == len(texts) - 1:
            yield docs[at:n + 1], rows[at:n + 1], texts[at:n + 1]
            at, size = n + 1, 0


def strings_of(texts: pa.Table, contested: pa.Table, parts: int, buckets: int) -> pa.Table:
    """Ask about every single string of the contested phrases of one part's documents."""
    places, found = places_of(contested), []
    docs, rows, all_texts = texts_of(texts)
    _, distinct = np.unique(rows, return_index=True)
    for docs, rows, some in in_groups(docs[distinct], rows[distinct], [all_texts[n] for n in distinct]):
        parsed, first = Parsed(some), []
        for row, offset, text in zip(rows, parsed.offsets, some):
            a, z = (np.searchsorted(places["row"], row, side=side) for side in ("left", "right"))
            count, start = places["count"][a:z].astype(np.int64), places["start"][a:z].astype(np.int64)
            every = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            first.append(every[every <= len(text) - WIDTH] + offset)
        if parsed.strings and len(first := np.concatenate(first)):
            found.append(parsed.records(first, 1, docs, rows))
    return table(send(joined(found), parts, buckets) if found else [])


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def cut_out(texts: pa.Table, found: pa.Table) -> pa.Table:
    """One part's documents without the strings found to be repeats."""
    row, start, count = (v.astype(np.int64) for v in places_of(found).values())
    out = {"doc_id": texts.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for _, own, text in zip(*texts_of(texts)):
        a, z = np.searchsorted(row, own, side="left"), np.searchsorted(row, own, side="right")
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, np.minimum(start[a:z], len(text)), 1)
        np.add.at(edges, np.minimum(start[a:z] + count[a:z] + WIDTH - 1, len(text)), -1)
        gone = np.cumsum(edges)[:-1] > 0
        out["n_bytes"].append(len(text))
        out["n_removed"].append(int(gone.sum()))
        out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()))
        out["kept"].append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return pa.table(out, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                           ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that remain; n_spans counts the maximal runs
    removed.  Uses doc_id and text; other columns are ignored.

    - Strings are judged on the input, not on what is left, and never cross documents.
    - A null text counts as empty; texts under ``WIDTH`` bytes stay whole.
    - Rows that repeat a doc_id don't remove each other, whatever their texts.
      A null doc_id counts as the largest.
    - An empty table gives no row.
    """
    size, unique = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
                            F.count_distinct(F.col("doc_id").cast("long")) == F.count(F.lit(1))).first()
    parts, buckets = int(size // BYTES_PER_PART) + 1, int(size // BYTES_PER_BUCKET) + 1
    row = F.col("doc_id").cast("long") if unique else F.xxhash64("doc_id", "text")
    texts = docs.select(F.pmod(row, F.lit(parts)).cast("int").alias("part"), row.alias("row"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def parse(batches):
        waiting, n = [], 0
        for b in batches:
            for ids, rows, some in in_groups(*texts_of(pa.Table.from_batches([b]))):
                parsed = Parsed(some)
                if parsed.strings:
                    waiting.append(parsed.records(*parsed.phrases(), ids, rows))
                    n += len(waiting[-1]["doc"])
                if n >= SENT_TOGETHER:
                    yield from table(send(joined(waiting), parts, buckets)).to_batches()
                    waiting, n = [], 0
        if waiting:
            yield from table(send(joined(waiting), parts, buckets)).to_batches()

    phrases = texts.mapInArrow(parse, MESSAGE)
    answers = checkpointed(phrases.groupBy("to").applyInArrow(lambda t: decide(t, parts), MESSAGE))

    by_part = texts.groupBy("part")
    strings = by_part.cogroup(answers.where("kind = 'contested'").groupBy("to")).applyInArrow(
        lambda t, c: strings_of(t, c, parts, buckets), MESSAGE)
    more = strings.groupBy("to").applyInArrow(lambda t: decide(t, parts), MESSAGE)
    found = answers.unionByName(more).where("kind = 'found'")
    return by_part.cogroup(found.groupBy("to")).applyInArrow(cut_out, KEPT)
