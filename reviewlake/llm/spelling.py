"""Groups of spelling variants: words one edit apart, found through Bloom filters.

A word's neighbours differ from it by one inserted, deleted or replaced code
point.  Joining all edits of all words with the vocabulary would shuffle
hundreds of strings a word.  So the vocabulary's hashes go into blocked Bloom
filters, one for each word length, and every task probes the edits of its words
against them.  Only edits that a filter lets through are shuffled, to an exact
join with the vocabulary that removes false positives.

* A filter's block is one 64-bit number holding two words on average.  Blocks
  are made by a grouped ``bit_or`` on Spark; only finished filters reach the
  driver, to be broadcast.
* At most ``words_per_pass`` words are in the filters at a time, four bytes a
  word.  A larger vocabulary is dealt into parts by hash, and the words are
  probed against one part after another.
* An edit's hash follows from the word's own in a few operations, so no edited
  string is built unless its hash passes.
* A pair is probed from one side: deletions from the longer word, replacements
  by a smaller code point.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import checkpointed

RUN = re.compile("[A-Za-zÀ-ÿ]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: The code points of words after lower-casing A-Z.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 200_000
#: Words of this length or longer share a filter.
LONGEST = 64
WORDS_PER_PASS = 1 << 24


def lower(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(ASCII_LOWER)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are maximal runs of Latin letters up to U+00FF, with A-Z lower-cased.
    A null or empty text has none; repeated rows count each time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(map(lower, seen), pa.string(), size=len(seen)),
                                                pa.array(seen.values(), pa.int64(), size=len(seen))], names=["word", "n"])
            seen.clear()
            return found

        seen: Counter[str] = Counter()
        for b in batches:
            for text in b.column("text"):
                seen.update(RUN.findall(text.as_py() or ""))
                if len(seen) >= COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# -- hashes of words and of their edits -----------------------------------------

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + BASE)


def powers(length: int) -> np.ndarray:
    """BASE to the power of 0 to ``length``, modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(length, BASE), dtype=np.uint64)])


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """For words of one length, a row each: the hash of every prefix, the empty one first."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i, column in enumerate(values(codes).T):
        out[:, i + 1] = out[:, i] * BASE + column
    return out


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions in ``words``, code points) for each length that occurs."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        joined = "".join([words[i] for i in at]).encode("utf-32-le")
        yield int(length), at, np.frombuffer(joined, np.uint32).reshape(len(at), length)


class Filters:
    """Blocked Bloom filters by word length, for one part of a vocabulary."""

    def __init__(self, blocks: dict[int, int], parts: int, part: int):
        self.sizes, self.parts, self.part = blocks, np.uint64(parts), np.uint64(part)
        self.blocks: dict[int, np.ndarray] = {}

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(in this part, block, bits to set) of words with these hashes."""
        mixed = mix(hashes)
        size = np.uint64(self.sizes.get(min(length, LONGEST), 1))
        block = ((mixed >> np.uint64(32)) * size) >> np.uint64(32)
        bits = np.zeros(len(mixed), np.uint64)
        for k in range(0, 30, 6):
            bits |= np.uint64(1) << ((mixed >> np.uint64(k)) & np.uint64(63))
        return mix(mixed) % self.parts == self.part, block, bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of hashes whose word may be in the vocabulary."""
        blocks = self.blocks.get(min(length, LONGEST))
        if blocks is None:
            return np.empty(0, np.int64)
        here, block, bits = self.place(length, hashes)
        return np.flatnonzero(here & (blocks[block] & bits == bits))


def build_filters(vocabulary: DataFrame, sizes: dict[int, int], parts: int, part: int) -> Filters:
    filters = Filters(sizes, parts, part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for length, _, codes in by_length(b.column("word").to_pylist()):
                here, block, bits = filters.place(length, prefix_hashes(codes)[:, -1])
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(here.sum(), min(length, LONGEST), np.int32),
                    "block": block[here].astype(np.int64), "bits": bits[here].view(np.int64)})

    made = vocabulary.select("word").mapInArrow(run, "shard int, block long, bits long").groupBy(
        "shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    shard, block, bits = (made.column(c).to_numpy() for c in ("shard", "block", "bits"))
    for s in np.unique(shard):
        filters.blocks[int(s)] = np.zeros(sizes[int(s)], np.uint64)
        filters.blocks[int(s)][block[shard == s]] = bits[shard == s].view(np.uint64)
    return filters


def probe(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """(position of a word, edited word) for every edit that the filters let through."""
    letters = values(ALPHABET)
    for length, at, codes in by_length(words):
        prefixes, power = prefix_hashes(codes), powers(length)
        whole = prefixes[:, -1]
        smaller = np.searchsorted(ALPHABET, codes)
        for i in range(length):
            rest = power[length - 1 - i]
            # Without its last letter a run of equal letters is the same, whichever of them goes.
            cut = np.flatnonzero(codes[:, i] != codes[:, i + 1]) if i + 1 < length else np.arange(len(at))
            shorter = prefixes[cut, i] * rest + whole[cut] - prefixes[cut, i + 1] * rest
            for k in filters.may_hold(length - 1, shorter):
                word = words[at[cut[k]]]
                yield at[cut[k]], word[:i] + word[i + 1:]
            counts = smaller[:, i]
            row = np.repeat(np.arange(len(at)), counts)
            letter = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            replaced = whole[row] + (letters[letter] - values(codes[:, i])[row]) * rest
            for k in filters.may_hold(length, replaced):
                word = words[at[row[k]]]
                yield at[row[k]], f"{word[:i]}{chr(ALPHABET[letter[k]])}{word[i + 1:]}"


def near_pairs(vocabulary: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """(word, n, near, near_n) for every pair of words one edit apart, each pair once.

    ``vocabulary`` has distinct words of ``count_words`` and their n.
    """
    counts = dict(vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST))).count().collect())
    parts = max(1, -(-sum(counts.values()) // words_per_pass))
    sizes = {shard: -(-n // (2 * parts)) for shard, n in counts.items()}
    spark, found = vocabulary.sparkSession, None
    for part in range(parts):
        filters = spark.sparkContext.broadcast(build_filters(vocabulary, sizes, parts, part))

        def run(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for b in batches:
                hits = list(probe(b.column("word").to_pylist(), filters.value))
                yield pa.RecordBatch.from_arrays(
                    [*b.take(pa.array([i for i, _ in hits], pa.int64())).columns, pa.array([e for _, e in hits], pa.string())],
                    names=["word", "n", "near"])

        hits = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, near string")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = vocabulary.select("word", "n", F.col("word").alias("near")).where("false")
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following forms from word ends.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so chains are short and never run in circles.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(roots.join(onward, "root", "left"))
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2,
                      words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """One row per frequent word: its usual form, and the form at the end of the chain.

    ``counts`` has distinct ``word`` and ``n``, as ``count_words`` gives them.
    Words under ``min_length`` code points or ``min_count`` occurrences are left
    out everywhere.  form is the word's most frequent neighbour (of equally
    frequent ones the least by code point) if that one occurs at least ``times``
    as often as the word, else null; root is the word itself if it has no form.
    An empty table gives no row.
    """
    vocabulary = checkpointed(counts.select("word", F.col("n").cast("long").alias("n")).where(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)))
    pairs = checkpointed(near_pairs(vocabulary, words_per_pass))
    sides = (pairs.select("word", "n", "near", "near_n")
             .unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                       F.col("word").alias("near"), F.col("n").alias("near_n")))
             .unionByName(vocabulary.withColumns({"near": F.lit(None).cast("string"), "near_n": F.lit(None).cast("long")})))
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), F.col("near"))))
    best = sides.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), first.alias("first"))
    usual = -F.col("first.rank") >= times * F.col("n")
    words = checkpointed(best.select("word", "n", "n_near", F.when(usual, F.col("first.near")).alias("form"),
                                     F.when(usual, -F.col("first.rank")).alias("form_n")))
    roots = follow_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
