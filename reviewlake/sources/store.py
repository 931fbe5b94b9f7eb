"""One store for everything the loads keep: staging, archive, processed, quarantine and landed rows.

A table is a set of immutable folders.  ``versions`` lists which folders make
up which table, one small file per version, and the latest one counts.  A load
writes its folders first and then one new version, so a change to several
tables becomes visible at once: a job that stops before leaves the store as it
was, and its rerun starts from there.  One writer works at a time.

Rows are partitioned by the month of ``review_time``, so a comparison with held
reviews reads only the months that new rows touch.  A landing day that may still
go on arriving has a part of its own, which the next piece of that day replaces.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.keys import KEY, natural_key
from reviewlake.session import saved
from reviewlake.sources.lake import read_if_exists

PART, LANDED, MONTH = "held_part", "held_landed", "held_month"
#: Month of rows without a time, and landing day of rows whose day is complete.
NONE = "none"


class Part(NamedTuple):
    """Rows that one write added to a table: those of an open landing day, or all others."""

    table: str
    part: str
    landed: str
    schema: str


VERSIONS = "table string, part string, landed string, schema string, note string"


def month_of(review_time: str = "review_time") -> Column:
    return F.coalesce(F.date_format(review_time, "yyyy-MM"), F.lit(NONE))


def open_part(day: str | None) -> Column:
    """The part that a row belongs to while landing day ``day`` is open."""
    return F.when(F.col("ingest_date").cast("string") == day, F.lit(day)).otherwise(F.lit(NONE)).alias(LANDED)


def by_month(rows: DataFrame) -> DataFrame:
    """``rows`` written once with their month, those of a month together.

    Several tables can then take them without moving them again.
    """
    return saved(rows.withColumn(MONTH, month_of()).hint("rebalance", MONTH))


def _partitioned(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in (PART, LANDED, MONTH))])


class ReviewStore:
    """The store under ``root``, as of its latest version when first used and after own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._now: tuple[int, list] | None = None

    def _latest(self) -> tuple[int, list]:
        if self._now is None:
            versions = read_if_exists(self.spark, f"{self.root}/versions")
            latest = 0 if versions is None else versions.agg(F.max("version")).first()[0]
            self._now = latest, [] if versions is None else versions.where(F.col("version") == latest).collect()
        return self._now

    def parts(self) -> list[Part]:
        return [Part(r.table, r.part, r.landed, r.schema) for r in self._latest()[1] if r.table]

    def notes(self) -> set[str]:
        """What the jobs behind all versions so far noted."""
        versions = read_if_exists(self.spark, f"{self.root}/versions")
        return set() if versions is None else {r.note for r in versions.where("note != ''").select("note").distinct().collect()}

    def read(self, *tables: str, except_days: set[str] = frozenset()) -> DataFrame | None:
        """The rows of ``tables`` with their part and month; None if they hold nothing."""
        out, parts = None, self.parts()
        for table in tables:
            held = [p for p in parts if p.table == table and p.landed not in except_days]
            if held:
                rows = (self.spark.read.schema(_partitioned(T.StructType.fromJson(json.loads(held[-1].schema))))
                        .option("basePath", f"{self.root}/{table}")
                        .parquet(*(f"{self.root}/{table}/{PART}={p.part}/{LANDED}={p.landed}" for p in held)).drop(PART))
                out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
        return out

    def _write(self, table: str, rows: DataFrame, before: list[Part]) -> list[Part]:
        days = [r[0] for r in rows.select(LANDED).distinct().collect()] if LANDED in rows.columns else \
            [] if rows.isEmpty() else [NONE]
        if not days:
            return []
        part = uuid.uuid4().hex[:12]
        schema = T.StructType([f for f in rows.schema.fields if f.name not in (LANDED, MONTH)])
        if LANDED not in rows.columns:
            rows = rows.withColumn(LANDED, F.lit(NONE))
        if MONTH not in rows.columns:  # others come from ``by_month`` or a store, which keep months together
            rows = rows.withColumn(MONTH, month_of()).hint("rebalance", LANDED, MONTH)
        (rows.write.partitionBy(LANDED, MONTH).parquet(f"{self.root}/{table}/{PART}={part}"))
        for p in before:  # columns that only earlier parts have stay readable
            older = T.StructType.fromJson(json.loads(p.schema)).fields
            schema = T.StructType([*schema.fields, *(f for f in older if f.name not in schema.fieldNames())])
        return [Part(table, part, day, schema.json()) for day in days]

    def commit(self, add: dict[str, DataFrame], replace: set[str] = frozenset(), days: set[str] = frozenset(),
               note: str = "") -> None:
        """Add rows to tables and publish all of it at once.

        Tables in ``replace`` lose their earlier rows.  ``days`` are open
        landing days that are loaded anew: their parts leave the tables in ``add``.
        """
        version, now = self._latest()
        kept = [Part(r.table, r.part, r.landed, r.schema) for r in now if r.table and r.table not in replace
                and not (r.table in add and r.landed in days)]
        for table, rows in add.items():
            kept += self._write(table, rows, [p for p in kept if p.table == table][-1:])
        rows = [("", "", "", "", note), *((*p, "") for p in kept)]
        (self.spark.createDataFrame(rows, VERSIONS).withColumn("version", F.lit(version + 1)).coalesce(1)
             .write.mode("append").partitionBy("version").parquet(f"{self.root}/versions"))
        self._now = None


def rows_months(rows: DataFrame) -> DataFrame:
    return rows.select(month_of().alias(MONTH)).distinct()


def read_existing_keys(held: DataFrame, months: DataFrame) -> DataFrame:
    """Distinct natural keys among ``held`` rows of ``months``; only key columns of those months are read.

    ``months`` has one row per month, a few hundred at most, and is broadcast.
    """
    return held.join(F.broadcast(months), MONTH, "left_semi").select(natural_key().alias("_held")).distinct()


def not_held(rows: DataFrame, held: DataFrame | None, months: DataFrame | None = None) -> DataFrame:
    """``rows`` whose natural key is not among ``held``, which come from ``ReviewStore.read``.

    Keys compare null-safely, reviewers without outer spaces.  ``months`` are
    those of ``rows``, for callers that can tell them without shuffled rows.
    """
    if held is None:
        return rows
    keys = read_existing_keys(held, rows_months(rows) if months is None else months)
    return rows.join(keys, (F.col(KEY) if KEY in rows.columns else natural_key()) == F.col("_held"), "left_anti")
