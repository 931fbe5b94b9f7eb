"""Sentiment labelling: offline keyword rule, numeric score, batches for a
remote model, reply parsing, and remote labelling on the executors.

Remote labelling runs inside ``mapInPandas``: each task cuts its own rows into
batches and calls a caller-supplied ``list[str] -> list[str]`` function, so
the work is spread over executors instead of looping on the driver.  The
request rate budget is divided among concurrently running tasks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.keys import review_fingerprint
from reviewlake.functions.text import strip_whitespace
from reviewlake.operators.numbering import number_rows

# Keyword rule: a comment containing one of NEGATIVE_WORDS is negative, else
# one containing POSITIVE_WORDS is positive, else neutral.  Matching is on
# the lower-cased text, inside words, with no Unicode normalisation.
NEGATIVE_WORDS = ("bad", "giả")
POSITIVE_WORDS = ("good", "tốt")

LABEL_SCORES = {"positive": 1.0, "negative": -1.0, "neutral": 0.0}


def _contains_any(text: Column, words) -> Column:
    out = None
    for w in words:
        c = F.contains(text, F.lit(w))
        out = c if out is None else out | c
    return out


def lexicon_label(comment: Column) -> Column:
    text = F.lower(F.coalesce(comment, F.lit("")))
    return (F.when(_contains_any(text, NEGATIVE_WORDS), F.lit("negative"))
             .when(_contains_any(text, POSITIVE_WORDS), F.lit("positive"))
             .otherwise(F.lit("neutral")))


def label_score(label: Column) -> Column:
    """1, -1 or 0 for the three exact labels; null for anything else."""
    out = F.lit(None).cast("double")
    for lab, score in LABEL_SCORES.items():
        out = F.when(label == F.lit(lab), F.lit(score)).otherwise(out)
    return out


def label_sentiment_lexicon(df: DataFrame) -> DataFrame:
    label = lexicon_label(F.col("comment"))
    return df.withColumn("sentiment_label", label).withColumn(
        "sentiment_score", label_score(F.col("sentiment_label")))


def sentiment_score(df: DataFrame) -> DataFrame:
    """Keep a supplied score; derive a missing one from the label."""
    return df.withColumn("sentiment_score",
                         F.coalesce(F.col("sentiment_score"), label_score(F.col("sentiment_label"))))


# ---------------------------------------------------------------------------
# Batches for the remote model
# ---------------------------------------------------------------------------

BATCH_ORDER = ["review_fingerprint", "platform", "item_id", "reviewer_name", "review_time"]


def build_label_batches(gated: DataFrame, batch_size: int = 50) -> DataFrame:
    """Cut reviews into batches of ``batch_size`` and render numbered lists."""
    rows = gated.withColumn("review_fingerprint", review_fingerprint())
    numbered = number_rows(rows.select(*BATCH_ORDER, "comment"), BATCH_ORDER)
    numbered = numbered.withColumns({
        "batch_no": (F.col("row_no") / batch_size).cast("long").cast("int"),
        "_line": F.format_string("%d. %s", (F.col("row_no") % batch_size + 1).cast("int"),
                                 F.coalesce(F.col("comment"), F.lit(""))),
    })
    grouped = numbered.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("row_no", "review_fingerprint", "_line"))).alias("_rows"))
    return grouped.select(
        "batch_no",
        F.size("_rows").alias("review_count"),
        F.transform("_rows", lambda r: r["review_fingerprint"]).alias("review_fingerprints"),
        F.array_join(F.transform("_rows", lambda r: r["_line"]), "\n").alias("numbered_list"),
    )


# ---------------------------------------------------------------------------
# Replies of the remote model
# ---------------------------------------------------------------------------

def reply_line_label(line: Column) -> Column:
    """'positive' if the line contains it, else 'negative', else neutral.

    The substring test is deliberate: 'not positive' reads as positive.
    """
    return (F.when(F.contains(line, F.lit("positive")), F.lit("positive"))
             .when(F.contains(line, F.lit("negative")), F.lit("negative"))
             .otherwise(F.lit("neutral")))


def parse_label_responses(replies: DataFrame) -> DataFrame:
    """One label per review key sent, matched to reply lines by position.

    Blank lines are dropped first, so a preamble line shifts every label; keys
    without a line are neutral and extra lines are ignored.
    """
    lines = F.filter(
        F.transform(F.split(F.coalesce(F.col("response"), F.lit("")), "\n"),
                    lambda ln: F.lower(strip_whitespace(ln))),
        lambda ln: F.length(ln) > 0,
    )
    exploded = replies.select("batch_id", lines.alias("_lines"),
                              F.posexplode("review_keys").alias("_pos", "review_key"))
    line = F.try_element_at(F.col("_lines"), (F.col("_pos") + 1).cast("int"))
    return exploded.select(
        "batch_id", (F.col("_pos") + 1).cast("int").alias("position"), "review_key",
        F.coalesce(reply_line_label(line), F.lit("neutral")).alias("sentiment_label"),
    )


# ---------------------------------------------------------------------------
# Remote labelling on the executors
# ---------------------------------------------------------------------------

KEY_COLUMNS = ["platform", "item_id", "reviewer_name", "review_time"]
LABEL_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("review_time", T.TimestampNTZType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
])


def label_sentiment_remote(df: DataFrame,
                           classify: Callable[[list[str]], list[str]] | None,
                           batch_size: int = 50,
                           min_interval_s: float = 4.1,
                           concurrent_tasks: int = 1) -> DataFrame:
    """Label every row through ``classify`` in batches of ``batch_size``.

    ``classify`` receives the batch's comments (null as '') and returns one
    label per comment; a short or long answer is padded with neutral or cut.
    A batch whose call raises is labelled neutral.  With no ``classify`` every
    row is neutral.  Each task waits ``min_interval_s * concurrent_tasks``
    between calls, so all tasks together stay under one call per
    ``min_interval_s``.
    """
    keys = df.select(*KEY_COLUMNS, "comment")
    if classify is None:
        return keys.select(*KEY_COLUMNS, F.lit("neutral").alias("sentiment_label"),
                           F.lit(0.0).alias("sentiment_score"))
    pause = max(0.0, min_interval_s) * max(1, concurrent_tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_call_at = 0.0

        def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
            nonlocal next_call_at
            comments = chunk["comment"].fillna("").tolist()
            wait = next_call_at - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            try:
                labels = list(classify(comments))
            except Exception:
                labels = []
            next_call_at = time.monotonic() + pause
            labels = [lab if lab in LABEL_SCORES else "neutral" for lab in labels[:len(comments)]]
            labels += ["neutral"] * (len(comments) - len(labels))
            out = chunk[KEY_COLUMNS].copy()
            out["sentiment_label"] = labels
            out["sentiment_score"] = [LABEL_SCORES[lab] for lab in labels]
            return out

        carry = None
        for pdf in batches:
            buf = pdf if carry is None else pd.concat([carry, pdf], ignore_index=True)
            full = len(buf) - len(buf) % batch_size
            for start in range(0, full, batch_size):
                yield label_chunk(buf.iloc[start:start + batch_size])
            carry = buf.iloc[full:] if full < len(buf) else None
        if carry is not None and len(carry):
            yield label_chunk(carry)

    return keys.mapInPandas(run, LABEL_SCHEMA)


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach labels by natural key (null-safe); unmatched rows are neutral."""
    lab = labels.select(*[F.col(c).alias(f"_l_{c}") for c in KEY_COLUMNS],
                        F.col("sentiment_label").alias("_label"),
                        F.col("sentiment_score").alias("_score"))
    cond = None
    for c in KEY_COLUMNS:
        e = df[c].eqNullSafe(lab[f"_l_{c}"])
        cond = e if cond is None else cond & e
    joined = df.join(lab, cond, "left")
    return joined.withColumns({
        "sentiment_label": F.coalesce(F.col("_label"), F.lit("neutral")),
        "sentiment_score": F.coalesce(F.col("_score"), F.lit(0.0)),
    }).drop(*[f"_l_{c}" for c in KEY_COLUMNS], "_label", "_score")


# ---------------------------------------------------------------------------
# Clients for ``label_sentiment_remote``
# ---------------------------------------------------------------------------

INSTRUCTION = (
    "Classify the sentiment of each numbered product review as positive, negative or neutral.\n"
    "Answer with one label per line, in the same order, and nothing else.\n\n"
)


def send_label_batches(batches: DataFrame, send: Callable[[str], str | None]) -> DataFrame:
    """Send each batch of ``build_label_batches`` to a text-in, text-out model.

    Returns the raw replies as ``parse_label_responses`` takes them.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["response"] = [send(INSTRUCTION + text) for text in f.pop("numbered_list")]
            yield f

    return batches.select(F.col("batch_no").cast("string").alias("batch_id"),
                          F.col("review_fingerprints").alias("review_keys"), "numbered_list").mapInPandas(
        run, "batch_id string, review_keys array<string>, response string")


def keyword_classifier(comments: list[str]) -> list[str]:
    """The keyword rule as a batch classifier, for running the remote path offline."""
    out = []
    for c in comments:
        text = (c or "").lower()
        if any(w in text for w in NEGATIVE_WORDS):
            out.append("negative")
        elif any(w in text for w in POSITIVE_WORDS):
            out.append("positive")
        else:
            out.append("neutral")
    return out
