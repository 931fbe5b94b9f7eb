"""Raw review landings of both marketplaces, and their aligned union.

Each source lands Parquet under its own root, partitioned by ``ingest_date``
(one folder per landing day).  ``scan_raw`` reads one source with its declared
schema; a day filter on the partition column prunes folders, and on a single
file it is pushed to the Parquet reader as a row-group filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.schemas import ALIGNED, LAZADA_RAW, SHOPEE_RAW

SOURCE_SCHEMAS = {"shopee": SHOPEE_RAW, "lazada": LAZADA_RAW}


def scan_raw(spark: SparkSession, path: str, source: str,
             day: dt.date | str | None = None) -> DataFrame:
    """Read one raw source.  ``day=None`` is a full scan of every landing."""
    df = spark.read.schema(SOURCE_SCHEMAS[source]).parquet(path)
    if day is not None:
        df = df.where(F.col("ingest_date") == F.lit(day).cast("date"))
    return df


def align_source(df: DataFrame) -> DataFrame:
    """Cast a source to the canonical column types before the union.

    Lazada keeps ``item_id`` as text; only a string of digits becomes a
    bigint, anything else (spaces, letters, overflow) becomes null.
    """
    types = {f.name: f.dataType for f in ALIGNED.fields}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name == "item_id" and dict(df.dtypes)[name] == "string":
            c = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def union_aligned(*sources: DataFrame) -> DataFrame:
    """Bag union of sources with different columns, in alphabetical order.

    A column a source lacks is a typed null for its rows.
    """
    aligned = [align_source(df) for df in sources]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    known = [f.name for f in ALIGNED.fields]
    extra = sorted(c for c in out.columns if c not in known)
    for f in ALIGNED.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*sorted(known + extra))


def read_sources(spark: SparkSession, paths: dict[str, str],
                 day: dt.date | str | None = None) -> DataFrame:
    """Read every source in ``paths`` (source -> root) and align them.

    A source whose path cannot be found is skipped; if none can be read the
    load has nothing to do and ``FileNotFoundError`` is raised.
    """
    frames = []
    for source, path in paths.items():
        try:
            df = scan_raw(spark, path, source, day)
            df.schema  # resolve the relation now so a missing path fails here
            frames.append(df)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    if not frames:
        raise FileNotFoundError(f"no raw source readable among {sorted(paths)}")
    return union_aligned(*frames)
