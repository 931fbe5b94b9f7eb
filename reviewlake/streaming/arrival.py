"""Load raw review files into staging as they land.

Each micro-batch holds the rows of newly arrived files and is loaded like a run
of daily loads over its landing days (see ``reviewlake.plans.loads.load_rows``),
against staging and archive together.

A landing day may be split over micro-batches, and a later copy of a review can
be the better one.  So the store keeps the raw rows of the newest day.  If more
of that day arrives, the whole day is loaded anew and takes the place of what
its first pieces brought.  Files that arrive in landing-day order therefore give
the same rows as one load per day, however they are cut into batches.

A replayed micro-batch finds its note in the store and changes nothing.  There
is no watermark: reviews of any age are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.plans.loads import load_rows
from reviewlake.schemas import STAGING, STAGING_COLUMNS
from reviewlake.sources.raw import union_aligned
from reviewlake.sources.store import LANDED, MONTH, ReviewStore
from reviewlake.streaming.common import run_available

OPEN_DAY = "open_day"


def load_batch(store: ReviewStore, checkpoint: str):
    def load(batch: DataFrame, epoch_id: int) -> None:
        note = f"{checkpoint} {epoch_id}"
        if note in store.notes():
            return
        rows, reopened = batch, None
        newest = rows.agg(F.max("ingest_date").cast("string")).first()[0]
        earlier = store.read(OPEN_DAY)
        if earlier is not None:
            day = earlier.select("ingest_date").first()[0]
            if not rows.where(F.col("ingest_date") == day).isEmpty():
                rows, reopened = rows.unionByName(earlier.drop(LANDED, MONTH)), str(day)
        still_open = rows.where(F.col("ingest_date") == newest)
        load_rows(store, rows, reopened=reopened, still_open=newest, add={OPEN_DAY: still_open},
                  replace={OPEN_DAY}, note=note)
    return load


def ingest_on_arrival(spark: SparkSession, shopee: DataFrame, lazada: DataFrame, store: ReviewStore,
                      checkpoint: str) -> DataFrame:
    """Run the arrival loader over every file available now.

    ``shopee`` and ``lazada`` are file streams of the raw sources.  Returns
    the rows the stream has appended so far (the processed table).
    """
    arrivals = union_aligned(shopee, lazada)
    run_available(arrivals.writeStream.foreachBatch(load_batch(store, checkpoint)), checkpoint)
    appended = store.read("processed")
    if appended is None:
        return spark.createDataFrame([], STAGING)
    return appended.select(*[F.col(c).cast(STAGING[c].dataType).alias(c) for c in STAGING_COLUMNS])
