"""Lake sinks: raw landing, quarantine, crawl checkpoints and published warehouse tables.

All sinks are Parquet folders under one lake root.  Appends are made
idempotent by anti-joining the new rows against the sink's own contents
first, so replaying a batch after a failure adds nothing.  A sink that is
rewritten from its own contents is checkpointed before the write, which cuts
the plan's dependency on the files being replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.operators import marts
from reviewlake.session import checkpointed


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_shopee(self) -> str:
        return self.path("raw", "shopee")

    @property
    def raw_lazada(self) -> str:
        return self.path("raw", "lazada")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine_reviews")

    @property
    def checkpoints(self) -> str:
        return self.path("checkpoints")

    @property
    def warehouse(self) -> str:
        return self.path("warehouse")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None):
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_raw_landing(df: DataFrame, path: str) -> None:
    """Append typed raw rows under ``path``, one folder per ingest_date.

    Rows already landed (exact repeats of a replayed batch) are skipped.  The
    comparison uses plain equality on ``ingest_date``, the partition column,
    so dynamic partition pruning reads only the landing days of the new rows.
    An empty frame writes nothing.
    """
    others = [c for c in df.columns if c != "ingest_date"]
    append_new(df, path, others, partition_by=["ingest_date"], equal_cols=["ingest_date"])


KEY_COLUMNS = ["platform", "item_id", "reviewer_name", "review_time"]


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None,
               equal_cols: list[str] | None = None) -> None:
    """Append rows whose key is not yet in the sink at ``path``.

    ``key`` columns compare null-safely; ``equal_cols`` (never null, usually
    the sink's partition columns) compare with plain equality, which lets
    Spark prune the existing sink to the partitions the new rows touch.
    """
    equal_cols = list(equal_cols or [])
    existing = read_if_exists(df.sparkSession, path)
    new = df
    if existing is not None:
        if equal_cols:
            # The partitions the new rows touch: few values, so broadcast; the
            # semi-join lets Spark prune the sink's scan to those partitions.
            touched = F.broadcast(df.select(*equal_cols).distinct())
            existing = existing.join(touched, equal_cols, "left_semi")
        cols = equal_cols + key
        ex = existing.select(*[F.col(c).alias(f"_e_{c}") for c in cols]).distinct()
        cond = None
        for c in cols:
            e = (df[c] == ex[f"_e_{c}"]) if c in equal_cols else df[c].eqNullSafe(ex[f"_e_{c}"])
            cond = e if cond is None else cond & e
        new = df.join(ex, cond, "left_anti")
    if partition_by:
        new.repartition(*partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        new.write.mode("append").parquet(path)


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append rejected rows with their reasons, partitioned by landing day.

    A failed write fails the job.  Replayed rows are skipped, comparing only
    against the landing days being written.
    """
    append_new(bad, path, KEY_COLUMNS, partition_by=["ingest_date"], equal_cols=["ingest_date"])


def materialize_models(spark: SparkSession, stg: DataFrame, warehouse_dir: str) -> dict[str, DataFrame]:
    """Publish stg_reviews as a view and replace dimension, fact and marts.

    Returns the published models, read back from their tables.
    """
    from reviewlake.operators import warehouse

    stg.createOrReplaceTempView("stg_reviews")
    dim = warehouse.dim_product(stg)
    fact = warehouse.fact_reviews(stg)
    base = warehouse_dir.rstrip("/")
    dim.write.mode("overwrite").parquet(f"{base}/dim_product")
    fact.write.mode("overwrite").parquet(f"{base}/fact_reviews")
    dim_t = spark.read.parquet(f"{base}/dim_product")
    fact_t = spark.read.parquet(f"{base}/fact_reviews")
    built = {"stg_reviews": spark.table("stg_reviews"), "dim_product": dim_t, "fact_reviews": fact_t}
    for name, fn in (("mart_daily_sentiment", marts.mart_daily_sentiment),
                     ("mart_product_summary", marts.mart_product_summary),
                     ("mart_rating_distribution", marts.mart_rating_distribution)):
        fn(fact_t, dim_t).write.mode("overwrite").parquet(f"{base}/{name}")
        built[name] = spark.read.parquet(f"{base}/{name}")
    for name, df in built.items():
        if name != "stg_reviews":
            df.createOrReplaceTempView(name)
    return built


def replace_with(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` even when ``df`` was read from it.

    The rows are checkpointed first (to the shared checkpoint folder), so the
    write no longer depends on the files it replaces.
    """
    frozen = checkpointed(df)
    frozen.write.mode("overwrite").parquet(path)
    return frozen
