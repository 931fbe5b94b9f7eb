"""Jobs over the raw landings: union, cleaning, gate, quarantine, counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import dedup, ingest_reports
from reviewlake.plans.context import Tables
from reviewlake.session import work_path
from reviewlake.sources import lake as sinks
from reviewlake.sources.lake import Lake

KEY_AND_DAY = ["platform", "item_id", "reviewer_name", "review_time", "ingest_date"]


def union_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw sources stacked with shared, typed columns."""
    return Tables(spark, folder).aligned


def clean_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, dated raw reviews, one row per natural key."""
    return Tables(spark, folder).cleaned


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews that pass the quality gate."""
    return Tables(spark, folder).gated


def quarantine_rows(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Cleaned reviews the gate rejects, with their reasons.

    The rows are appended to the lake's quarantine table (a failed write
    fails the job) and returned as written.
    """
    bad = Tables(spark, folder).quarantined
    lk = lake or Lake(work_path(spark, "lake"))
    sinks.write_quarantine(bad, lk.quarantine)
    return spark.read.schema(bad.schema).parquet(lk.quarantine).select(*bad.columns)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined reviews per platform and reason."""
    t = Tables(spark, folder)
    return ingest_reports.quarantine_summary(t.cleaned)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and ingest date: read, distinct, passed and rejected rows."""
    return ingest_reports.run_counts(Tables(spark, folder).aligned)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and ingest date: rows landing over a week after the review."""
    return ingest_reports.late_arrival_report(Tables(spark, folder).aligned)


def review_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct legacy fingerprints of loaded staging rows."""
    return ingest_reports.fingerprint_counts(Tables(spark, folder).staged)


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy fingerprints that merge distinct reviews."""
    return ingest_reports.fingerprint_collisions(Tables(spark, folder).staged)


def dedup_against_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Gated reviews of every landing that staging does not hold yet."""
    t = Tables(spark, folder)
    return dedup.dedup_against_existing(t.gated, t.staged).select(*KEY_AND_DAY)
