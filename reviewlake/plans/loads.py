"""Load jobs: the daily incremental load, the full backfill, archiving, and the daily run of all.

They keep their tables in a ``ReviewStore``; reviews held are those in staging
and archive together.  A job that is given no store uses a fresh one under the
checkpoint root whose staging starts as the project's ``staged_reviews``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.keys import KEY, natural_key
from reviewlake.operators import checks, warehouse
from reviewlake.operators.clean import clean_and_enrich, reject_reasons, split_judged
from reviewlake.operators.loading import Labeller, first_passing_copies, to_staging
from reviewlake.operators.repair import repair_reviews
from reviewlake.operators.sentiment import label_sentiment_lexicon
from reviewlake.schemas import STAGING, STAGING_COLUMNS
from reviewlake.session import saved, work_path
from reviewlake.sources.lake import materialize_models
from reviewlake.sources.raw import read_sources
from reviewlake.sources.store import LANDED, MONTH, ReviewStore, by_month, not_held, open_part, rows_months
from reviewlake.sources.tables import read_table, table_path

DEFAULT_DAY = dt.date(2025, 5, 31)
DEFAULT_AS_OF = dt.date(2025, 6, 1)
HELD = ("staging", "archive")


def raw_paths(folder: str) -> dict[str, str]:
    return {"shopee": table_path(folder, "shopee_reviews_raw"),
            "lazada": table_path(folder, "lazada_reviews_raw")}


def new_store(spark: SparkSession, folder: str) -> ReviewStore:
    """A fresh store whose staging starts as the folder's staged_reviews."""
    store = ReviewStore(spark, work_path(spark, "store"))
    store.commit({"staging": read_table(spark, folder, "staged_reviews")})
    return store


def held_reviews(store: ReviewStore) -> DataFrame:
    """Staging and archive together, in the staging columns."""
    held = store.read(*HELD)
    return store.spark.createDataFrame([], STAGING) if held is None else held.select(*STAGING_COLUMNS)


def load_rows(store: ReviewStore, aligned: DataFrame, labeller: Labeller = label_sentiment_lexicon,
              reopened: str | None = None, still_open: str | None = None,
              add: dict[str, DataFrame] | None = None, replace: set[str] = frozenset(),
              note: str = "") -> DataFrame:
    """Load landed rows as daily loads in turn would; returns the rows added to staging.

    Only reviews not held yet are labelled, each once, and a rejected row is
    quarantined only if its review was neither held nor rejected before.  All
    tables change in one step.  What landing day ``reopened`` brought earlier is
    replaced: ``aligned`` must hold all of its rows.  Day ``still_open`` can be
    replaced later.

    Landed rows are shuffled once, by natural key: held reviews leave first, and
    what is left is compared, deduplicated and judged where it lies.
    """
    days = {reopened} if reopened else set()
    keyed = aligned.withColumn(KEY, natural_key()).repartition(KEY)
    unseen = not_held(keyed, store.read(*HELD, except_days=days), rows_months(aligned))
    fresh, bad = split_judged(saved(first_passing_copies(unseen)))
    new = by_month(labeller(fresh))
    bad = saved(not_held(bad, store.read("quarantine", except_days=days)))
    if not add and new.isEmpty() and bad.isEmpty():
        return to_staging(new)
    part = [open_part(still_open)] if still_open else []
    store.commit({"staging": to_staging(new, F.col(MONTH), *part), "processed": new.select("*", *part),
                  "quarantine": bad.select("*", *part), **(add or {})},
                 replace=replace, days=days, note=note)
    return to_staging(new)


def run_incremental_load(spark: SparkSession, sources: dict[str, str], store: ReviewStore,
                         day: dt.date | str | None, labeller: Labeller = label_sentiment_lexicon) -> DataFrame:
    """Load one landing day (or every day, ``day=None``); running it again adds nothing."""
    return load_rows(store, read_sources(spark, sources, day), labeller)


def run_full_load(spark: SparkSession, sources: dict[str, str], store: ReviewStore,
                  labeller: Labeller = label_sentiment_lexicon) -> DataFrame:
    """Rebuild staging and the processed table from every raw file.

    The archive is emptied, since its reviews are rebuilt into staging.
    """
    cleaned = clean_and_enrich(read_sources(spark, sources, None))
    good, bad = split_judged(saved(cleaned.withColumn("reject_reasons", reject_reasons())))
    rows = by_month(labeller(good))
    store.commit({"staging": to_staging(rows, F.col(MONTH)), "processed": rows,
                  "quarantine": saved(not_held(bad, store.read("quarantine")))},
                 replace={"staging", "archive", "processed"})
    return to_staging(rows)


def run_archive(store: ReviewStore, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Move staging rows older than ``days`` before ``as_of`` to the archive; returns them.

    Rows without a date stay.  Both tables change in one step, so a stop loses
    and doubles nothing, and a rerun finds nothing more to move.
    """
    staging = store.read("staging")
    if staging is None:
        return store.spark.createDataFrame([], STAGING)
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    old = F.coalesce(F.col("review_date") < cutoff, F.lit(False))
    archived = staging.where(old)
    if not archived.isEmpty():
        store.commit({"staging": staging.where(~old), "archive": archived}, replace={"staging"})
    return archived.select(*STAGING_COLUMNS)


def run_repair(store: ReviewStore) -> DataFrame:
    """Replace staging with its repaired rows and quarantine the rejected ones; returns the new staging.

    Both tables change in one step, so a stop leaves staging as it was.
    """
    staging = store.read("staging")
    if staging is None:
        return store.spark.createDataFrame([], STAGING)
    good, bad = repair_reviews(staging.drop(MONTH))
    good, bad = saved(good), saved(not_held(bad, store.read("quarantine")))
    store.commit({"staging": good, "quarantine": bad}, replace={"staging"})
    return good.select(*STAGING_COLUMNS)


def load_reviews_incremental(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Daily load of one landing day; returns the rows appended to staging."""
    return run_incremental_load(spark, raw_paths(folder), new_store(spark, folder), day)


def load_reviews_full(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from every raw file; returns the rebuilt staging table."""
    return run_full_load(spark, raw_paths(folder), ReviewStore(spark, work_path(spark, "store")))


def archive_old_reviews(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """Move staging rows older than ``days`` before ``as_of`` to the archive; returns them."""
    return run_archive(new_store(spark, folder), as_of, days)


def staging_with_archive_dedup(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
                               day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Daily load after archiving: archived reviews still count as loaded."""
    store = new_store(spark, folder)
    run_archive(store, as_of)
    return run_incremental_load(spark, raw_paths(folder), store, day)


def daily_refresh(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  day: dt.date | str = DEFAULT_DAY, store: ReviewStore | None = None) -> DataFrame:
    """Archive old reviews, load a day, rebuild and test the warehouse; returns the product summary.

    The warehouse is built from staging and archive together, so archiving
    changes no figure.  A step that fails stops the later ones.
    """
    store = store or new_store(spark, folder)
    run_archive(store, as_of)
    run_incremental_load(spark, raw_paths(folder), store, day)
    built = materialize_models(spark, warehouse.stg_reviews(held_reviews(store)), work_path(spark, "warehouse"))
    saved(checks.test_report(built))
    return built["mart_product_summary"]


def quarantine_table_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine after a full load and then the daily loads of every landing day: replays add nothing.

    The daily loads run as one step that gives what loading day after day gives
    (see ``first_passing_copies``), instead of one small job after another.
    """
    store, sources = ReviewStore(spark, work_path(spark, "store")), raw_paths(folder)
    run_full_load(spark, sources, store)
    run_incremental_load(spark, sources, store, day=None)
    return store.read("quarantine").drop(LANDED, MONTH)


def repair_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after its repair: one valid row per review, with an accepted label and a score."""
    return run_repair(new_store(spark, folder))
