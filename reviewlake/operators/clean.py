"""Cleaning, deduplication and the quality gate of incoming reviews.

Deduplication keeps one row per natural key
``(platform, item_id, trim(reviewer_name), review_time)``, nulls equal.  It is
an aggregation, not a ranking window: ``max(struct(order..., row...))`` is
combined map-side, so a key repeated millions of times (a file landed many
times, a hot product) is reduced inside each task before the shuffle and no
single task has to hold a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import KEY, natural_key
from reviewlake.functions.text import code_points, trim_spaces

# Survivor order among copies of one review: newest landing, then most likes.
SURVIVOR_ORDER = ["ingest_date", "total_like"]


def trim_comments(df: DataFrame) -> DataFrame:
    """Trim the comment (spaces only)."""
    return df.withColumn("comment", trim_spaces(F.col("comment")))


def add_dates(df: DataFrame) -> DataFrame:
    """Derive review_date and year_month."""
    return df.withColumns({"review_date": F.to_date("review_time"),
                           "year_month": F.date_format("review_time", "yyyy-MM")})


def enrich(df: DataFrame) -> DataFrame:
    return add_dates(trim_comments(df))


def dedup_reviews(df: DataFrame, within: list[str] | None = None,
                  order: list[str] | None = None) -> DataFrame:
    """One row per natural key (and per ``within`` columns).

    The survivor is the greatest row by ``order`` (default newest
    ``ingest_date`` then highest ``total_like``, nulls lowest); remaining
    columns break ties so the result is the same under any partitioning.
    Columns that all copies share are not moved a second time beside the key.
    Rows that have their ``KEY`` column already keep it, and keep their
    partitioning by it.
    """
    order = list(order or SURVIVOR_ORDER)
    within = list(within or [])
    cols = df.columns
    shared = {c: f"{KEY}.{c}" for c in ("platform", "item_id", "review_time")} | {c: c for c in [KEY, *within]}
    ranked = [c for c in order + [c for c in cols if c not in order] if c not in shared]
    keyed = df if KEY in cols else df.withColumn(KEY, natural_key())
    best = keyed.groupBy(KEY, *within).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(shared.get(c, f"_best.{c}")).alias(c) for c in cols])


def clean_and_enrich(df: DataFrame) -> DataFrame:
    return add_dates(dedup_reviews(trim_comments(df)))


def reject_reasons(min_comment_length: int = 3) -> Column:
    """Reasons a cleaned row fails the gate, in a fixed order; empty if none.

    A null tested value is a failure with a reason, so every row lands in
    exactly one of the two outputs.
    """
    rating = F.col("rating")
    comment = F.col("comment")
    return F.array_compact(F.array(
        F.when(F.col("item_id").isNull(), F.lit("null_item_id")),
        F.when(rating.isNull() | ~rating.between(1, 5), F.lit("bad_rating")),
        F.when(comment.isNull() | (code_points(comment) <= min_comment_length),
               F.lit("short_comment")),
    ))


def passes_gate(min_comment_length: int = 3) -> Column:
    return F.size(reject_reasons(min_comment_length)) == 0


def quality_gate(df: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Keep rows with an item id, a rating of 1 to 5 and a comment longer
    than ``min_comment_length`` code points."""
    return df.where(passes_gate(min_comment_length))


def quarantine_rows(df: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Rows the gate rejects, with ``reject_reasons``."""
    return (df.withColumn("reject_reasons", reject_reasons(min_comment_length))
              .where(F.size("reject_reasons") > 0))


def split_gate(df: DataFrame, min_comment_length: int = 3) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with reasons) from one reasons column."""
    return split_judged(df.withColumn("reject_reasons", reject_reasons(min_comment_length)))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with reasons) of rows that have their ``reject_reasons``."""
    return (judged.where(F.size("reject_reasons") == 0).drop("reject_reasons"),
            judged.where(F.size("reject_reasons") > 0))
