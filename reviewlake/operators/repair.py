"""Bringing staged reviews, dirty from earlier loads, to what today's rules allow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.clean import dedup_reviews, enrich, split_gate
from reviewlake.operators.sentiment import LABEL_SCORES, label_score, lexicon_label

#: Which copy of a review stays: the greatest by these columns, nulls lowest.
COPY_ORDER = ["total_like", "comment", "rating", "sentiment_label", "sentiment_score"]


def repair_reviews(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one valid row per review, rejected rows with their reasons).

    A label that is right but for case and outer spaces is put right; any other
    is replaced by the keyword rule's.  A score stays only beside a label that
    was right as stored.  Repairing repaired rows changes nothing.
    """
    exact = F.coalesce(F.col("sentiment_label").isin(*LABEL_SCORES), F.lit(False))
    tidy = F.lower(F.trim("sentiment_label"))
    label = F.when(tidy.isin(*LABEL_SCORES), tidy).otherwise(lexicon_label(F.col("comment")))
    score = F.coalesce(F.when(exact, F.col("sentiment_score")), label_score(label))
    repaired = enrich(staged.withColumns({"sentiment_label": label, "sentiment_score": score}))
    good, bad = split_gate(repaired)
    return dedup_reviews(good, order=COPY_ORDER), bad
