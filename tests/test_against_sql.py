"""Every job with reference SQL returns the same rows as DuckDB running it."""

import pytest

from reviewlake.plans import (crawl, ingest, ingest_sql, insights, insights_sql, labelling, loads,
                              loads_sql, market, market_sql, quality, streams, warehouse, warehouse_sql)
from tests.oracle import assert_same, duck

CASES = {
    "union_aligned": (ingest.union_aligned, ingest_sql.UNION_ALIGNED_SQL),
    "clean_and_enrich": (ingest.clean_and_enrich, ingest_sql.CLEAN_AND_ENRICH_SQL),
    "quality_gate": (ingest.quality_gate, ingest_sql.QUALITY_GATE_SQL),
    "quarantine_rows": (ingest.quarantine_rows, ingest_sql.QUARANTINE_ROWS_SQL),
    "quarantine_summary": (ingest.quarantine_summary, ingest_sql.QUARANTINE_SUMMARY_SQL),
    "run_counts": (ingest.run_counts, ingest_sql.RUN_COUNTS_SQL),
    "late_arrival_report": (ingest.late_arrival_report, ingest_sql.LATE_ARRIVAL_REPORT_SQL),
    "review_fingerprint": (ingest.review_fingerprint, ingest_sql.REVIEW_FINGERPRINT_SQL),
    "fingerprint_collisions": (ingest.fingerprint_collisions, ingest_sql.FINGERPRINT_COLLISIONS_SQL),
    "dedup_against_existing": (ingest.dedup_against_existing, ingest_sql.DEDUP_AGAINST_EXISTING_SQL),
    "stg_reviews": (warehouse.stg_reviews, warehouse_sql.STG_REVIEWS_SQL),
    "dim_product": (warehouse.dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    "fact_reviews": (warehouse.fact_reviews, warehouse_sql.FACT_REVIEWS_SQL),
    "mart_daily_sentiment": (warehouse.mart_daily_sentiment, warehouse_sql.MART_DAILY_SENTIMENT_SQL),
    "mart_product_summary": (warehouse.mart_product_summary, warehouse_sql.MART_PRODUCT_SUMMARY_SQL),
    "mart_rating_distribution": (warehouse.mart_rating_distribution,
                                 warehouse_sql.MART_RATING_DISTRIBUTION_SQL),
    "order_marts": (warehouse.order_marts, warehouse_sql.ORDER_MARTS_SQL),
    "negative_surge_alerts": (market.negative_surge_alerts, market_sql.NEGATIVE_SURGE_ALERTS_SQL),
    "complaint_phrases": (market.complaint_phrases, market_sql.COMPLAINT_PHRASES_SQL),
    "product_scorecard": (warehouse.product_scorecard, warehouse_sql.PRODUCT_SCORECARD_SQL),
    "brand_performance": (insights.brand_performance, insights_sql.BRAND_PERFORMANCE_SQL),
    "delivery_vs_sentiment": (insights.delivery_vs_sentiment, insights_sql.DELIVERY_VS_SENTIMENT_SQL),
    "flash_sale_effect": (insights.flash_sale_effect, insights_sql.FLASH_SALE_EFFECT_SQL),
    "counterfeit_alerts": (insights.counterfeit_alerts, insights_sql.COUNTERFEIT_ALERTS_SQL),
    "top_formulas": (insights.top_formulas, insights_sql.TOP_FORMULAS_SQL),
    "platform_sentiment_trend": (insights.platform_sentiment_trend,
                                 insights_sql.PLATFORM_SENTIMENT_TREND_SQL),
    "monthly_trends": (insights.monthly_trends, insights_sql.MONTHLY_TRENDS_SQL),
    "data_health_metrics": (insights.data_health_metrics, insights_sql.DATA_HEALTH_METRICS_SQL),
    "lake_file_inventory": (insights.lake_file_inventory, insights_sql.LAKE_FILE_INVENTORY_SQL),
    "product_rename_history": (insights.product_rename_history,
                               insights_sql.PRODUCT_RENAME_HISTORY_SQL),
    "shared_product_names": (insights.shared_product_names, insights_sql.SHARED_PRODUCT_NAMES_SQL),
    "label_agreement": (insights.label_agreement, insights_sql.LABEL_AGREEMENT_SQL),
    "sentiment_score": (insights.sentiment_score, insights_sql.SENTIMENT_SCORE_SQL),
    "label_sentiment_lexicon": (insights.label_sentiment_lexicon,
                                insights_sql.LABEL_SENTIMENT_LEXICON_SQL),
    "check_not_null": (quality.check_not_null, insights_sql.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (quality.check_accepted_values, insights_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_unique": (quality.check_unique, insights_sql.CHECK_UNIQUE_SQL),
    "check_relationships": (quality.check_relationships, insights_sql.CHECK_RELATIONSHIPS_SQL),
    "build_warehouse": (quality.build_warehouse, insights_sql.BUILD_WAREHOUSE_SQL),
    "load_reviews_full": (loads.load_reviews_full, loads_sql.LOAD_REVIEWS_FULL_SQL),
    "load_reviews_incremental": (loads.load_reviews_incremental,
                                 loads_sql.LOAD_REVIEWS_INCREMENTAL_SQL),
    "ingest_on_arrival": (streams.ingest_on_arrival, loads_sql.INGEST_ON_ARRIVAL_SQL),
    "archive_old_reviews": (loads.archive_old_reviews, loads_sql.ARCHIVE_OLD_REVIEWS_SQL),
    "staging_with_archive_dedup": (loads.staging_with_archive_dedup, loads_sql.LOAD_REVIEWS_INCREMENTAL_SQL),
    "repair_staging": (loads.repair_staging, loads_sql.REPAIR_STAGING_SQL),
    "recrawl_due_products": (crawl.recrawl_due_products, loads_sql.RECRAWL_DUE_PRODUCTS_SQL),
    "build_label_batches": (labelling.build_label_batches, loads_sql.BUILD_LABEL_BATCHES_SQL),
    "stream_run_counts": (streams.stream_run_counts, ingest_sql.RUN_COUNTS_SQL),
    "stream_daily_sentiment": (streams.stream_daily_sentiment, warehouse_sql.MART_DAILY_SENTIMENT_SQL),
    "stream_counterfeit_alerts": (streams.stream_counterfeit_alerts,
                                  insights_sql.COUNTERFEIT_ALERTS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder_name, name):
    import os
    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
