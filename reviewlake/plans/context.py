"""Shared derivations over the project's tables, built lazily per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import clean, warehouse
from reviewlake.sources.raw import read_sources
from reviewlake.sources.tables import read_table, table_path


class Tables:
    """The project's tables in ``folder`` and the frames derived from them.

    Every property is a lazy DataFrame; nothing is computed until an action,
    so Catalyst sees (and prunes) the whole chain of each job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def aligned(self) -> DataFrame:
        """Both raw sources, aligned; a missing source is skipped."""
        return read_sources(self.spark, {
            "shopee": table_path(self.folder, "shopee_reviews_raw"),
            "lazada": table_path(self.folder, "lazada_reviews_raw")})

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean.clean_and_enrich(self.aligned)

    @cached_property
    def gated(self) -> DataFrame:
        return clean.quality_gate(self.cleaned)

    @cached_property
    def quarantined(self) -> DataFrame:
        return clean.quarantine_rows(self.cleaned)

    @cached_property
    def staged(self) -> DataFrame:
        return self.read("staged_reviews")

    @cached_property
    def stg(self) -> DataFrame:
        return warehouse.stg_reviews(self.staged)

    @cached_property
    def dim(self) -> DataFrame:
        return warehouse.dim_product(self.stg)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_reviews(self.stg)
