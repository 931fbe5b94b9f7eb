"""The review load: clean, gate, skip loaded reviews, label, shape for staging.

``first_passing_copies`` states a sequence of daily loads as one set-based
step.  Loading days d1 < d2 < ... one after another appends each unseen
review from the first day whose same-day survivor passes the gate; later
copies are skipped as already loaded.  All of it happens within a review's
natural key, so rows that are partitioned by it are not shuffled again, and a
batch holding many landing days needs no loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.keys import KEY
from reviewlake.operators.clean import add_dates, dedup_reviews, reject_reasons, trim_comments
from reviewlake.schemas import STAGING

Labeller = Callable[[DataFrame], DataFrame]


def first_passing_copies(keyed: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """The rows to load and the rejected ones, as if each landing day were loaded in turn.

    ``keyed`` has the aligned columns and ``KEY``.  Each day is deduplicated on
    its own; among a review's passing day-survivors the earliest day wins.
    Rejected day-survivors stay with their ``reject_reasons``, which are empty
    for rows to load.
    """
    daily = dedup_reviews(trim_comments(keyed), within=["ingest_date"]).withColumn(
        "reject_reasons", reject_reasons(min_comment_length))
    rejected = F.size("reject_reasons") > 0
    turn = F.row_number().over(Window.partitionBy(KEY).orderBy(rejected, F.col("ingest_date").asc_nulls_first()))
    kept = daily.withColumn("_turn", turn).where(rejected | (F.col("_turn") == 1)).drop("_turn", KEY)
    return add_dates(kept).select(*[c for c in keyed.columns if c != KEY], "review_date", "year_month", "reject_reasons")


def to_staging(labelled: DataFrame, *more: Column) -> DataFrame:
    """The 18 staging columns with their staging types, and any ``more``."""
    return labelled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING.fields], *more)
