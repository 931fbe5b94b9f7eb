"""Counters and reports about what each load reads, keeps and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import review_fingerprint
from reviewlake.functions.measures import pct
from reviewlake.operators.clean import SURVIVOR_ORDER, enrich, reject_reasons


RUN_KEY = ["platform", "ingest_date", "item_id", "_reviewer", "review_time"]


def daily_survivors(aligned: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Per (landing day, natural key): raw copies and whether the survivor passes.

    The survivor of a day's copies is chosen as in ``dedup_reviews``.  One
    aggregation, combined map-side, yields both the copy count and the
    survivor, so raw rows are read once.  Works on static and streaming
    frames alike.
    """
    rows = enrich(aligned)
    rest = [c for c in rows.columns if c not in SURVIVOR_ORDER]
    best = F.max(F.struct(*[F.col(c) for c in SURVIVOR_ORDER + rest])).alias("_best")
    agg = rows.groupBy("platform", "ingest_date", "item_id",
                       F.trim("reviewer_name").alias("_reviewer"), "review_time").agg(
        F.count(F.lit(1)).alias("rows_read"), best)
    survivor = agg.select(*RUN_KEY, "rows_read", F.col("_best.rating").alias("rating"),
                          F.col("_best.comment").alias("comment"))
    return survivor.select(*RUN_KEY, "rows_read",
                           (F.size(reject_reasons(min_comment_length)) == 0).alias("passed"))


def count_runs(survivors: DataFrame) -> DataFrame:
    return survivors.groupBy("platform", "ingest_date").agg(
        F.sum("rows_read").alias("rows_read"), F.count(F.lit(1)).alias("rows_unique"),
        F.count_if("passed").alias("rows_passed"), F.count_if(~F.col("passed")).alias("rows_rejected"))


def run_counts(aligned: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Per platform and ingest date: rows read, distinct, passed, rejected.

    Each ingest date is deduplicated on its own, as a daily load sees it.
    """
    return count_runs(daily_survivors(aligned, min_comment_length))


def late_arrival_report(aligned: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per platform and ingest date: how many reviews land late, and how late."""
    lag = F.datediff(F.col("ingest_date"), F.to_date("review_time"))
    return aligned.groupBy("platform", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("review_time").isNull()).alias("null_time_rows"),
        F.count_if(lag > lag_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


REASONS = ["null_item_id", "bad_rating", "short_comment"]


def quarantine_summary(cleaned: DataFrame, min_comment_length: int = 3) -> DataFrame:
    """Quarantined rows per platform and reason, as a share of cleaned rows.

    One aggregation over the cleaned rows counts the platform total and each
    reason together; reasons that never occur give no row.
    """
    reasons = reject_reasons(min_comment_length)
    counts = cleaned.withColumn("_reasons", reasons).groupBy("platform").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.array_contains("_reasons", r)).alias(r) for r in REASONS])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in REASONS])
    out = counts.select("platform", "_total", F.explode(rows).alias("r")).select(
        "platform", "r.reason", "r.rows", "_total").where(F.col("rows") > 0)
    return out.select("platform", "reason", "rows",
                      pct(F.col("rows"), F.col("_total")).alias("share_pct"))


def fingerprint_counts(staged: DataFrame) -> DataFrame:
    """Distinct legacy fingerprints of staged rows, with their row counts."""
    return (staged.select(review_fingerprint().alias("review_fingerprint"))
            .groupBy("review_fingerprint").agg(F.count(F.lit(1)).alias("row_count")))


def fingerprint_collisions(staged: DataFrame) -> DataFrame:
    """Fingerprints that distinct natural keys share.

    Rows are first reduced per (fingerprint, exact key) -- repeats of one key
    collapse map-side -- and then per fingerprint.
    """
    per_key = (staged.groupBy(review_fingerprint().alias("review_fingerprint"),
                              "platform", "item_id", "reviewer_name", "review_time")
               .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_key.groupBy("review_fingerprint")
            .agg(F.count(F.lit(1)).alias("distinct_keys"), F.sum("_rows").alias("rows"))
            .where(F.col("distinct_keys") > 1))
