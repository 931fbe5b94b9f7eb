"""Reference SQL (DuckDB dialect) stating what the analysis and data-test
jobs return.  Built on the warehouse statements in ``warehouse_sql``."""

from reviewlake.plans.ingest_sql import GATED_CTE
from reviewlake.plans.warehouse_sql import FACT_CTE, MEASURES, STG_CTE, _round

BRAND_PERFORMANCE_SQL = "WITH" + FACT_CTE + f""",
g AS (
  SELECT dim_brand AS brand, year_month, {MEASURES}
  FROM joined GROUP BY dim_brand, year_month
)
SELECT *, {_round("100 * total_reviews", "sum(total_reviews) OVER (PARTITION BY year_month)", 2)}
          AS month_share_pct
FROM g"""

DELIVERY_VS_SENTIMENT_SQL = "WITH" + FACT_CTE + f""",
g AS (
  SELECT time_delivery, count(*) AS n, sum(rating) AS r,
         count(*) FILTER (WHERE sentiment_label = 'negative') AS neg
  FROM joined GROUP BY time_delivery
),
t AS (SELECT sum(n) AS n_all, sum(neg) AS neg_all FROM g)
SELECT time_delivery, n AS review_count, {_round("r", "n", 2)} AS avg_rating,
       {_round("100 * neg", "n", 2)} AS negative_pct,
       {_round("CAST(neg AS HUGEINT) * n_all", "CAST(n AS HUGEINT) * neg_all", 4)} AS negative_ratio
FROM g, t"""

FLASH_SALE_EFFECT_SQL = "WITH" + FACT_CTE + f""",
p AS (
  SELECT *, CASE WHEN regexp_replace(price, '[^0-9]', '', 'g') <> ''
                 THEN CAST(regexp_replace(price, '[^0-9]', '', 'g') AS DOUBLE) END AS price_value
  FROM joined
)
SELECT dim_brand AS brand, flash_sale, count(*) AS review_count,
       {_round("sum(rating)", "count(*)", 2)} AS avg_rating,
       {_round("100 * count(*) FILTER (WHERE sentiment_label = 'positive')", "count(*)", 2)}
         AS positive_pct,
       avg(price_value) AS avg_price, var_samp(price_value) AS price_variance
FROM p GROUP BY dim_brand, flash_sale"""

COUNTERFEIT_ALERTS_SQL = "WITH" + FACT_CTE + """
SELECT product_key, any_value(dim_product_name) AS product_name, any_value(platform) AS platform,
       review_date, count(*) AS mention_count
FROM joined
WHERE sentiment_label = 'negative'
  AND (contains(lower(comment), 'fake') OR contains(lower(comment), 'hàng giả'))
GROUP BY product_key, review_date
HAVING count(*) >= 1"""

TOP_FORMULAS_SQL = "WITH" + FACT_CTE + f""",
g AS (
  SELECT dim_formula AS formula, count(*) AS review_count,
         count(*) FILTER (WHERE sentiment_label = 'positive') AS pos
  FROM joined WHERE dim_formula IS NOT NULL AND dim_formula <> '' GROUP BY dim_formula
),
r AS (
  SELECT *, row_number() OVER (
      ORDER BY CAST(pos AS HUGEINT) * 10000000000000000000000000 // review_count DESC,
               review_count DESC, formula ASC) AS rank
  FROM g
)
SELECT CAST(rank AS INTEGER) AS rank, formula, review_count,
       {_round("100 * pos", "review_count", 2)} AS positive_pct
FROM r WHERE rank <= 10"""

PLATFORM_SENTIMENT_TREND_SQL = "WITH" + FACT_CTE + """,
g AS (
  SELECT review_date, platform, count(*) AS review_count, avg(sentiment_score) AS avg_sentiment
  FROM joined WHERE review_date IS NOT NULL GROUP BY review_date, platform
)
SELECT *, avg_sentiment - lag(avg_sentiment) OVER (PARTITION BY platform ORDER BY review_date)
          AS sentiment_change
FROM g"""

MONTHLY_TRENDS_SQL = "WITH" + FACT_CTE + f"""
SELECT year_month, platform, {MEASURES} FROM joined GROUP BY year_month, platform"""

DATA_HEALTH_METRICS_SQL = """
SELECT count(*) AS staging_total_rows,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       count(*) FILTER (WHERE platform = 'shopee') AS shopee_rows,
       count(*) FILTER (WHERE platform = 'lazada') AS lazada_rows,
       max(review_time) AS last_ingest
FROM staged_reviews"""

LAKE_FILE_INVENTORY_SQL = """
SELECT CASE WHEN split_part(object_key, '/', 1) IN ('raw', 'checkpoints')
                 AND split_part(object_key, '/', 2) <> ''
            THEN split_part(object_key, '/', 1) || '/' || split_part(object_key, '/', 2)
            ELSE split_part(object_key, '/', 1) END AS zone,
       count(*) AS file_count, sum(size_bytes) AS total_bytes, max(last_modified) AS last_modified
FROM lake_objects WHERE NOT ends_with(object_key, '/')
GROUP BY ALL"""

PRODUCT_RENAME_HISTORY_SQL = "WITH" + STG_CTE + """,
names AS (
  SELECT platform, item_id, product_name, count(*) AS review_count,
         min(review_time) AS first_review_time, max(review_time) AS last_review_time
  FROM stg WHERE item_id IS NOT NULL GROUP BY platform, item_id, product_name
)
SELECT * FROM names
WHERE (platform, item_id) IN (SELECT (platform, item_id) FROM names
                              GROUP BY platform, item_id HAVING count(*) >= 2)"""

SHARED_PRODUCT_NAMES_SQL = "WITH" + FACT_CTE + """
SELECT product_name, platform, count(*) AS item_count, list_sort(list(item_id)) AS item_ids
FROM dim WHERE product_name IS NOT NULL
GROUP BY product_name, platform HAVING count(*) >= 2"""

LEXICON_CASE = """CASE WHEN contains(lower(coalesce(comment, '')), 'bad')
            OR contains(lower(coalesce(comment, '')), 'giả') THEN 'negative'
          WHEN contains(lower(coalesce(comment, '')), 'good')
            OR contains(lower(coalesce(comment, '')), 'tốt') THEN 'positive'
          ELSE 'neutral' END"""

LABEL_AGREEMENT_SQL = f"""
WITH pairs AS (
  SELECT sentiment_label AS stored_label, {LEXICON_CASE} AS lexicon_label, count(*) AS review_count
  FROM staged_reviews GROUP BY ALL
)
SELECT *, {_round("100 * review_count", "sum(review_count) OVER ()", 2)} AS share_pct FROM pairs"""

SENTIMENT_SCORE_SQL = """
SELECT platform, item_id, reviewer_name, review_time, sentiment_label,
       coalesce(sentiment_score, CASE sentiment_label WHEN 'positive' THEN 1.0
                                      WHEN 'negative' THEN -1.0 WHEN 'neutral' THEN 0.0 END)
         AS sentiment_score
FROM staged_reviews"""

CHECK_NOT_NULL_SQL = "WITH" + FACT_CTE + """,
mart AS (SELECT review_date AS report_date, platform, dim_product_name FROM joined GROUP BY ALL)
SELECT 'stg_reviews' AS model, 'platform' AS column_name, count(*) FILTER (WHERE platform IS NULL) AS null_rows FROM stg
UNION ALL SELECT 'stg_reviews', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM stg
UNION ALL SELECT 'stg_reviews', 'comment', count(*) FILTER (WHERE comment IS NULL) FROM stg
UNION ALL SELECT 'dim_product', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dim
UNION ALL SELECT 'dim_product', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM dim
UNION ALL SELECT 'dim_product', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM dim
UNION ALL SELECT 'fact_reviews', 'review_key', count(*) FILTER (WHERE review_key IS NULL) FROM fact
UNION ALL SELECT 'fact_reviews', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM fact
UNION ALL SELECT 'mart_daily_sentiment', 'report_date', count(*) FILTER (WHERE report_date IS NULL) FROM mart
UNION ALL SELECT 'mart_daily_sentiment', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM mart"""

CHECK_ACCEPTED_VALUES_SQL = "WITH" + STG_CTE + """
SELECT 'platform' AS column_name, platform AS value, count(*) AS rows FROM stg
WHERE platform NOT IN ('shopee', 'lazada') GROUP BY platform
UNION ALL
SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM stg
WHERE rating NOT IN (1, 2, 3, 4, 5) GROUP BY rating
UNION ALL
SELECT 'sentiment_label', sentiment_label, count(*) FROM stg
WHERE sentiment_label NOT IN ('positive', 'negative', 'neutral') GROUP BY sentiment_label"""

CHECK_UNIQUE_SQL = "WITH" + FACT_CTE + """
SELECT 'dim_product' AS model, product_key AS key_value, count(*) AS occurrences FROM dim
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_reviews', review_key, count(*) FROM fact
WHERE review_key IS NOT NULL GROUP BY review_key HAVING count(*) > 1"""

CHECK_RELATIONSHIPS_SQL = "WITH" + FACT_CTE + """
SELECT review_key, product_key FROM fact
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim)"""

LABEL_SENTIMENT_LEXICON_SQL = "WITH" + GATED_CTE + f"""
SELECT platform, item_id, reviewer_name, review_time, {LEXICON_CASE} AS sentiment_label,
       CASE {LEXICON_CASE} WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END
         AS sentiment_score
FROM gated"""

BUILD_WAREHOUSE_SQL = "WITH" + FACT_CTE + """,
mart AS (SELECT review_date AS report_date, platform, dim_product_name FROM joined GROUP BY ALL),
report AS (
  SELECT 'stg_reviews' AS model, 'platform' AS column_name, 'not_null' AS test,
         count(*) FILTER (WHERE platform IS NULL) AS failures FROM stg
  UNION ALL SELECT 'stg_reviews', 'rating', 'not_null', count(*) FILTER (WHERE rating IS NULL) FROM stg
  UNION ALL SELECT 'stg_reviews', 'comment', 'not_null', count(*) FILTER (WHERE comment IS NULL) FROM stg
  UNION ALL SELECT 'stg_reviews', 'platform', 'accepted_values',
    count(*) FILTER (WHERE platform NOT IN ('shopee', 'lazada')) FROM stg
  UNION ALL SELECT 'stg_reviews', 'rating', 'accepted_values',
    count(*) FILTER (WHERE rating NOT IN (1, 2, 3, 4, 5)) FROM stg
  UNION ALL SELECT 'stg_reviews', 'sentiment_label', 'accepted_values',
    count(*) FILTER (WHERE sentiment_label NOT IN ('positive', 'negative', 'neutral')) FROM stg
  UNION ALL SELECT 'dim_product', 'product_key', 'not_null', count(*) FILTER (WHERE product_key IS NULL) FROM dim
  UNION ALL SELECT 'dim_product', 'product_key', 'unique', count(*) FROM (
    SELECT product_key FROM dim WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product', 'item_id', 'not_null', count(*) FILTER (WHERE item_id IS NULL) FROM dim
  UNION ALL SELECT 'dim_product', 'platform', 'not_null', count(*) FILTER (WHERE platform IS NULL) FROM dim
  UNION ALL SELECT 'fact_reviews', 'review_key', 'not_null', count(*) FILTER (WHERE review_key IS NULL) FROM fact
  UNION ALL SELECT 'fact_reviews', 'review_key', 'unique', count(*) FROM (
    SELECT review_key FROM fact WHERE review_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fact_reviews', 'product_key', 'not_null', count(*) FILTER (WHERE product_key IS NULL) FROM fact
  UNION ALL SELECT 'fact_reviews', 'product_key', 'relationships', count(*) FROM fact
    WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim)
  UNION ALL SELECT 'mart_daily_sentiment', 'report_date', 'not_null',
    count(*) FILTER (WHERE report_date IS NULL) FROM mart
  UNION ALL SELECT 'mart_daily_sentiment', 'platform', 'not_null',
    count(*) FILTER (WHERE platform IS NULL) FROM mart
)
SELECT *, failures = 0 AS passed FROM report"""
