"""Invariants: totals reconcile and results do not depend on partitioning."""

from pyspark.sql import functions as F

from reviewlake.operators import clean, marts
from reviewlake.plans import insights, warehouse
from reviewlake.plans.context import Tables


def test_mart_totals_reconcile(spark, sf001):
    t = Tables(spark, sf001)
    joined = t.fact.where(F.col("product_key").isNotNull()).count()
    for mart in (marts.mart_daily_sentiment, marts.mart_product_summary):
        assert mart(t.fact, t.dim).agg(F.sum("total_reviews")).first()[0] == joined
    dist = marts.mart_rating_distribution(t.fact, t.dim)
    assert dist.agg(F.sum("review_count")).first()[0] == joined
    monthly = insights.monthly_trends(spark, sf001).agg(F.sum("total_reviews")).first()[0]
    assert monthly == joined


def test_gate_partitions_cleaned_rows(spark, odd):
    t = Tables(spark, odd)
    good, bad = clean.split_gate(t.cleaned)
    assert good.count() + bad.count() == t.cleaned.count()
    assert t.cleaned.count() <= t.aligned.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    jobs = (warehouse.mart_daily_sentiment, warehouse.dim_product, insights.top_formulas)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [rows(j(spark, sf001)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [rows(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
