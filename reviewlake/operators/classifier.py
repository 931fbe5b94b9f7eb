"""An offline sentiment classifier trained on stored staging labels.

It stands in for the remote model.  Features are hashed word tokens plus
character 3- and 4-grams of the lower-cased comment, so sub-word cues ('badly',
'hàng giả') count as they do for the keyword rule.  Features are binary (present
or not), so a long comment does not drown its cue words.  A comment has some
hundreds of them, so they are hashed where they stand in a whole batch of
comments, without a string for each.  Spark ML's multinomial logistic regression learns
the labels; each iteration is one distributed aggregation of gradients, and
scoring is a map over rows.  A fitted pipeline
is saved and loaded with Spark ML's own persistence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import review_fingerprint
from reviewlake.operators.sentiment import LABEL_SCORES, label_score, lexicon_label

LABELS = list(LABEL_SCORES)
NUM_FEATURES = 1 << 16
#: Training rows of one task at most, on average.  Their features are kept in memory and take some 2 KB a row.
ROWS_EACH = 50_000
#: Comments hashed together; each character takes some 100 bytes meanwhile.
ROWS_AT_ONCE = 256
HELD_OUT_DIGITS = ("c", "d", "e", "f")


def murmur3(quads: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """MurmurHash3 of the strings of ``size`` bytes at ``at``; ``quads`` holds the four bytes from each place on.

    A string that starts inside a character has ``?`` there.
    """
    def mixed(k: np.ndarray) -> np.ndarray:
        k = k * np.uint32(0xCC9E2D51)
        return (k << 15 | k >> 17) * np.uint32(0x1B873593)

    first = quads[at]
    first = np.where(first & 0xC0 == 0x80, first & 0xFFFFFF00 | ord("?"), first)
    h, done = np.full(len(at), 42, np.uint32), 0
    longer = np.flatnonzero(size >= 4)
    while len(longer):
        k = h[longer] ^ mixed(quads[at[longer] + done] if done else first[longer])
        h[longer] = (k << 13 | k >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
        done += 4
        longer = longer[size[longer] >= done + 4]
    rest = size & 3
    last = np.where(size < 4, first, quads[at + size - rest])
    h ^= mixed(last & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[rest]) ^ size.astype(np.uint32)
    h = (h ^ h >> 16) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> 13) * np.uint32(0xC2B2AE35)
    return h ^ h >> 16


def token_hashes(strings: pa.Array, ngrams: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the character n-grams of these lengths; without lengths, of the words that ``marked_words`` marks."""
    binary = strings.cast(pa.large_binary())
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    four = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    quads = four[:-3] | four[1:-2] << 8 | four[2:-1] << 16 | four[3:] << 24
    if ngrams:
        edges = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start, end = (np.concatenate(e) for e in zip(*((edges[:-n], edges[n:]) for n in ngrams)))
        # Characters such as emojis have two halves, and an n-gram starts at each.
        halved = data[start] >= 0xF0
        start, end = np.append(start, start[halved] + 3), np.append(end, end[halved])
    else:
        spaces = np.flatnonzero(data == ord(" "))
        start, end = spaces[:-1] + 1, spaces[1:]
        start, end = start[end - start > 2], end[end - start > 2]
    row = np.searchsorted(ends, start, "right") - 1
    inside = end <= ends[row + 1]
    return row[inside], murmur3(quads, start[inside], (end - start)[inside])


def marked_words(padded: Column) -> Column:
    """``w:`` and each word of a text that starts and ends with a space, with a space before it; a bare ``w:`` ends it."""
    return F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " w:")


@F.arrow_udf(VectorUDT())
def hashed_tokens(padded: pa.Array, words: pa.Array) -> pa.Array:
    """Which of NUM_FEATURES hashes occur among the 3- and 4-grams and the words of each text."""
    sizes, indices = [np.zeros(1, np.int32)], []
    for at in range(0, len(padded), ROWS_AT_ONCE):
        texts = padded.slice(at, ROWS_AT_ONCE)
        found = zip(token_hashes(texts, (3, 4)), token_hashes(words.slice(at, ROWS_AT_ONCE)))
        row, value = map(np.concatenate, found)
        keys = np.sort(row * NUM_FEATURES + value % NUM_FEATURES)
        distinct = keys[np.diff(keys, prepend=-1) > 0]
        sizes.append(np.bincount(distinct // NUM_FEATURES, minlength=len(texts)))
        indices.append((distinct % NUM_FEATURES).astype(np.int32))
    ends = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
    held = np.concatenate([np.zeros(0, np.int32), *indices])
    # The fields of a sparse vector, whose type is 0.
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(padded), np.int8)), pa.array(np.full(len(padded), NUM_FEATURES, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(held)), pa.ListArray.from_arrays(ends, pa.array(np.ones(len(held))))],
        names=["type", "size", "indices", "values"])


def comment_features(comment: Column) -> Column:
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(comment, F.lit(""))), F.lit(" "))
    return hashed_tokens(padded, marked_words(padded))


def labelled_rows(staged: DataFrame) -> DataFrame:
    """Staged rows usable for training: a comment and one of the three labels."""
    return staged.where(F.col("comment").isNotNull() & F.col("sentiment_label").isin(*LABELS))


def split_held_out(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, held_out) by the last hex digit of the legacy fingerprint."""
    digit = F.substring(review_fingerprint(), 32, 1)
    held = digit.isin(*HELD_OUT_DIGITS)
    return rows.where(~held), rows.where(held)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("_features", comment_features(F.col("comment")))


def dealt_out(rows: DataFrame, rows_each: int = ROWS_EACH) -> DataFrame:
    """The comment and label of ``rows``, in as many partitions as their number calls for.

    A file split of short comments grows some twentyfold as features, which
    every iteration reads again, so splits are too large for one task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.select("comment", "sentiment_label").repartition(max(cores, -(-rows.count() // rows_each)))


def train(rows: DataFrame, max_iter: int = 15, reg: float = 1e-5) -> PipelineModel:
    """Fit on all ``rows``."""
    indexer = StringIndexer(inputCol="sentiment_label", outputCol="_y", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", predictionCol="_pred",
                            family="multinomial", maxIter=max_iter, regParam=reg,
                            standardization=False,
                            # Only the label is used: without these columns a comment is scored once, not once for each.
                            rawPredictionCol="", probabilityCol="")
    return Pipeline(stages=[indexer, lr]).fit(_with_features(dealt_out(rows)))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` (never null) to ``df``; other columns stay."""
    indexer, scorer = model.stages[0], PipelineModel(stages=model.stages[1:])
    to_label = IndexToString(inputCol="_pred", outputCol="predicted_label", labels=indexer.labels)
    out = to_label.transform(scorer.transform(_with_features(df)))
    return out.drop("_features", "_pred")


def quality_report(predictions: DataFrame) -> DataFrame:
    """Per label: support, precision and recall of ``predicted_label``."""
    truth, pred = F.col("sentiment_label"), F.col("predicted_label")
    aggs = []
    for lab in LABELS:
        aggs += [F.count_if(truth == lab).alias(f"{lab}_support"),
                 F.count_if(pred == lab).alias(f"{lab}_predicted"),
                 F.count_if((truth == lab) & (pred == lab)).alias(f"{lab}_hit")]
    totals = predictions.agg(*aggs)
    rows = [F.struct(F.lit(lab).alias("label"), F.col(f"{lab}_support").alias("support"),
                     F.when(F.col(f"{lab}_predicted") > 0,
                            F.col(f"{lab}_hit") / F.col(f"{lab}_predicted")).alias("precision"),
                     F.when(F.col(f"{lab}_support") > 0,
                            F.col(f"{lab}_hit") / F.col(f"{lab}_support")).alias("recall"))
            for lab in LABELS]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def accuracy_vs_lexicon(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy of the model and of the keyword rule, side by side."""
    truth = F.col("sentiment_label")
    return predictions.agg(
        F.avg((F.col("predicted_label") == truth).cast("double")).alias("model_accuracy"),
        F.avg((lexicon_label(F.col("comment")) == truth).cast("double")).alias("lexicon_accuracy"))


def labelled_by_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = predict(model, df)
    return out.withColumn("sentiment_label", F.col("predicted_label")).withColumn(
        "sentiment_score", label_score(F.col("sentiment_label"))).drop("predicted_label")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
