"""Toxicity scores from a convolutional network over hashed word embeddings.

Words hash into two embedding tables whose rows add up.  Filters over one, two
and three words keep their highest response in the whole text, so one passage
is enough to mark a long document.  The score is the network's probability of
the toxic class.  Beside it, a threshold is calibrated for each language on
labelled documents that the network wasn't trained on.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.averaging import train_by_parts
from reviewlake.llm.convnet import ConvNet
from reviewlake.session import checkpointed, saved

HASHES = 1 << 16
#: Lower-cases A-Z; ASCII punctuation and control characters separate words.
WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Words of one text scored together; longer texts go piece by piece, overlapping by the widest filter.
PIECE = 1 << 15
BLANK = 0
MIN_TEXTS = 3
#: Passes over its texts that a part makes before all parts are averaged.
EPOCHS_EACH = 2


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash per word; a text without words has one blank."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()
    return np.array([crc32(w) for w in words] or [BLANK], np.uint32)


def symbols(hashes: np.ndarray) -> np.ndarray:
    """The row of each word in the two tables: the hash's lower and upper half."""
    return np.stack([hashes & 0xFFFF, hashes >> 16]).astype(np.int64)


class ToxicityModel:
    def __init__(self):
        self.net = ConvNet(vocabulary=HASHES, classes=2, widths=(1, 2, 3), filters=4, dim=8, tables=2)
        # Words never seen in training keep their first embedding, so it must be near nothing;
        # the bias keeps all filters learning from such a start.
        self.net.p["embed"] *= 0.1
        self.net.p["bias"] += 0.1
        self.thresholds: dict[str | None, float] = {}

    def features(self, texts: list[np.ndarray]) -> np.ndarray:
        """Highest responses per text; texts are scored in groups of about ``PIECE`` words."""
        pieces, owner = [], []
        for n, t in enumerate(texts):
            for at in range(0, len(t), PIECE):
                pieces.append(t[at:at + PIECE + self.net.pad])
                owner.append(n)
        out, group, words = [], [], 0
        for p in pieces:
            group.append(p)
            words += len(p)
            if words >= PIECE:
                out.append(self.net.features(*self.net.join([symbols(g) for g in group], BLANK)))
                group, words = [], 0
        if group:
            out.append(self.net.features(*self.net.join([symbols(g) for g in group], BLANK)))
        return np.maximum.reduceat(np.concatenate(out), np.searchsorted(owner, np.arange(len(texts))), axis=0)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.net.probabilities(self.features(texts))[:, 1].astype(float)


def recurring_words(texts: DataFrame) -> np.ndarray:
    """The hashes of all words that at least ``MIN_TEXTS`` rows of ``texts`` have, and the blank, sorted."""
    def count(batches):
        for b in batches:
            found, n = np.unique(np.concatenate([np.unique(t) for t in unpacked(b)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], names=["word", "n"])

    words = texts.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.where(F.col("n") >= MIN_TEXTS).select("word").toArrow().column("word").to_numpy()
    return np.unique(np.append(found, BLANK)).astype(np.uint32)


def unpacked(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(w, np.uint32) for w in rows.column("words").to_pylist()]


def train(model: ToxicityModel, texts: DataFrame, epochs: int, words_each: int) -> None:
    """Train on all ``texts`` (doc_id, toxic, words), in parts of about ``words_each`` words.

    Words of fewer than ``MIN_TEXTS`` texts teach nothing: they would only be memorised.
    """
    usable = recurring_words(texts)
    parts = -(-texts.agg(F.sum(F.length("words"))).first()[0] // (4 * words_each))
    each = epochs if parts == 1 else min(epochs, EPOCHS_EACH)

    def learn(net: ConvNet, part: pa.Table, n: int) -> None:
        part = part.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("words", "ascending")])
        known = [np.where(usable[np.searchsorted(usable, t) % len(usable)] == t, t, np.uint32(BLANK)) for t in unpacked(part)]
        net.train([symbols(t) for t in known], part.column("toxic").to_numpy(), each, batch=32, rate=0.01, drop=0.1,
                  pad_symbol=BLANK, seed=11 + n)

    # A checkpoint keeps its partitions, so the rounds don't shuffle the texts again.
    train_by_parts(model.net, checkpointed(texts.repartition(parts)), learn, -(-epochs // each))


def best_thresholds(scored: DataFrame) -> dict[str, float]:
    """Per language of ``scored`` (lang, toxic, score), the threshold with the best F1; the lowest of equals.

    Languages without a toxic example have none.
    """
    own = Window.partitionBy("lang")
    down, up = own.orderBy(F.desc("score")), own.orderBy("score")
    cuts = scored.where("lang IS NOT NULL").groupBy("lang", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")).select(
        "lang", "score", F.sum("hits").over(own).alias("toxic"), F.lag("score", 1, 0.0).over(up).alias("below"),
        (2 * F.sum("hits").over(down) / (F.sum("n").over(down) + F.sum("hits").over(own))).alias("f1"))
    best = cuts.where("toxic > 0").groupBy("lang").agg(
        F.max(F.struct("f1", (-F.col("score")).alias("low"), "below")).alias("at"))
    return {r["lang"]: (r["at"]["below"] - r["at"]["low"]) / 2 for r in best.collect()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, epochs: int = 10, default_threshold: float = 0.3,
                       words_each: int = 1 << 21) -> ToxicityModel | None:
    """Train and calibrate on every labelled document, whole.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and toxic (0 or 1).
    The labels, a number and a digit each, are broadcast, so that no text is
    shuffled; only word hashes are.  A fifth of the documents calibrates the
    thresholds, the rest trains the network; lang is used for the thresholds only.  Languages without a toxic example, and the entry
    None, keep ``default_threshold``.  None unless both labels occur.
    """
    def hash_words(batches):
        for b in batches:
            hashed = [word_hashes(t.as_py()).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("toxic"), b.column("lang"), pa.array(hashed, pa.binary())],
                names=["doc_id", "toxic", "lang", "words"])

    def score(batches):
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("toxic"), pa.array(model.score(unpacked(part)))],
                                                 names=["lang", "toxic", "score"])

    known = labels.where(F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    hashed = texts.join(F.broadcast(known), "doc_id").select("doc_id", "toxic", "lang", "text").mapInArrow(
        hash_words, "doc_id long, toxic int, lang string, words binary")
    calibrates = F.crc32(F.concat(F.lit("calibrate"), F.col("doc_id").cast("string")).cast("binary")) % 5 == 0
    labelled = saved(hashed.withColumn("calibrates", calibrates))
    training = labelled.where(~F.col("calibrates"))
    if training.select("toxic").distinct().count() < 2:
        return None
    model = ToxicityModel()
    train(model, training.select("doc_id", "toxic", "words"), epochs, words_each)
    scored = labelled.where("calibrates").select("lang", "toxic", "words").mapInArrow(
        score, "lang string, toxic int, score double")
    model.thresholds = {None: default_threshold} | best_thresholds(scored)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, threshold, flagged) for every row, scored on the whole text alone.

    Uses doc_id, text and lang; other columns are ignored.  ``lang`` only picks
    the threshold that ``flagged`` compares the score with.  Null, empty and
    wordless texts are scored like a blank word.  Without a model every score
    is 0.  Repeated rows get equal scores; an empty table gives no row.
    """
    thresholds = model.thresholds if model else {}

    def run(batches):
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                texts = [word_hashes(t.as_py()) for t in part.column("text")]
                scores = model.score(texts) if model else np.zeros(len(texts))
                limits = np.array([thresholds.get(x, thresholds.get(None, 0.5))
                                   for x in part.column("lang").to_pylist()], float)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(limits),
                     pa.array(scores >= limits)], names=["doc_id", "score", "threshold", "flagged"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        run, "doc_id long, score double, threshold double, flagged boolean")
