"""Data-test jobs and the full warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import checks, marts
from reviewlake.plans.context import Tables
from reviewlake.session import work_path
from reviewlake.sources import lake


def _models(t: Tables) -> dict[str, DataFrame]:
    return {"stg_reviews": t.stg, "dim_product": t.dim, "fact_reviews": t.fact,
            "mart_daily_sentiment": marts.mart_daily_sentiment(t.fact, t.dim)}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the ten columns the warehouse declares not null."""
    return checks.check_not_null(_models(Tables(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staging values outside the accepted sets."""
    return checks.check_accepted_values(Tables(spark, folder).stg)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse keys that occur more than once."""
    return checks.check_unique(_models(Tables(spark, folder)))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose product key has no dimension row."""
    t = Tables(spark, folder)
    return checks.check_relationships(t.fact, t.dim)


def build_warehouse(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild staging view, dimension, fact and marts, then test them.

    The dimension, fact and marts are written as Parquet tables (replacing
    earlier builds) and the tests read the written tables, so what is tested
    is what was published.  A failing test does not undo the build.
    """
    t = Tables(spark, folder)
    target = warehouse_dir or work_path(spark, "warehouse")
    built = lake.materialize_models(spark, t.stg, target)
    return checks.test_report(built)
