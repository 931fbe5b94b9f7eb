"""Declarative data tests.  Each returns its violating rows (or counts); an
empty result is a pass.  Every test is one aggregation or one anti-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the warehouse declares not null, per model.
NOT_NULL = {
    "stg_reviews": ["platform", "rating", "comment"],
    "dim_product": ["product_key", "item_id", "platform"],
    "fact_reviews": ["review_key", "product_key"],
    "mart_daily_sentiment": ["report_date", "platform"],
}

# Accepted values of staging columns; a null passes.
ACCEPTED_VALUES = {
    "platform": ["shopee", "lazada"],
    "rating": [1, 2, 3, 4, 5],
    "sentiment_label": ["positive", "negative", "neutral"],
}

UNIQUE = {"dim_product": "product_key", "fact_reviews": "review_key"}


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, null_rows) for ``columns`` in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.col(c).alias("null_rows")) for c in columns])).alias("t")).select("t.*")


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, columns in NOT_NULL.items():
        part = null_counts(models[model], model, columns)
        out = part if out is None else out.unionByName(part)
    return out


def accepted_value_violations(df: DataFrame, column: str, values) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return (bad.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(column).alias("column_name"), "value", "rows"))


def check_accepted_values(stg: DataFrame) -> DataFrame:
    out = None
    for column, values in ACCEPTED_VALUES.items():
        part = accepted_value_violations(stg, column, values)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, model: str, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), "key_value", "occurrences"))


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for model, column in UNIQUE.items():
        part = duplicate_keys(models[model], model, column)
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose non-null product key has no dimension row."""
    return (fact.where(F.col("product_key").isNotNull())
            .join(dim.select("product_key"), "product_key", "left_anti")
            .select("review_key", "product_key"))


def _report_rows(df: DataFrame, model: str, tests: list[tuple[str, str, object]]) -> DataFrame:
    """One pass over ``df`` computing several (column, test, failures) counts."""
    counts = df.agg(*[expr.alias(f"_t{i}") for i, (_c, _t, expr) in enumerate(tests)])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.lit(t).alias("test"), F.col(f"_t{i}").cast("long").alias("failures"))
            for i, (c, t, _e) in enumerate(tests)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def test_report(models: dict[str, DataFrame]) -> DataFrame:
    """The sixteen warehouse tests: (model, column_name, test, failures, passed).

    ``unique`` counts distinct values occurring more than once; every other
    test counts violating rows.  Each model is scanned once for its null and
    accepted-value tests; uniqueness and relationships add one aggregation or
    anti-join each.
    """
    stg, dim, fact = models["stg_reviews"], models["dim_product"], models["fact_reviews"]

    def nulls(column):
        return (column, "not_null", F.count_if(F.col(column).isNull()))

    def outside(column, values):
        bad = F.col(column).isNotNull() & ~F.col(column).isin(*values)
        return (column, "accepted_values", F.count_if(bad))

    parts = [
        _report_rows(stg, "stg_reviews", [nulls(c) for c in NOT_NULL["stg_reviews"]]
                     + [outside(c, v) for c, v in ACCEPTED_VALUES.items()]),
        _report_rows(dim, "dim_product", [nulls(c) for c in NOT_NULL["dim_product"]]),
        _report_rows(fact, "fact_reviews", [nulls(c) for c in NOT_NULL["fact_reviews"]]),
        _report_rows(models["mart_daily_sentiment"], "mart_daily_sentiment",
                     [nulls(c) for c in NOT_NULL["mart_daily_sentiment"]]),
    ]
    for model, column in UNIQUE.items():
        dups = duplicate_keys(models[model], model, column)
        parts.append(dups.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit("unique").alias("test"), "failures"))
    orphans = check_relationships(fact, dim)
    parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("fact_reviews").alias("model"), F.lit("product_key").alias("column_name"),
        F.lit("relationships").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
