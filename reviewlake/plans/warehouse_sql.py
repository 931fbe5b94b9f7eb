"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Ratios are rounded half away from zero on exact integers:
``sign(n) * ((2 * k * |n| + d) // (2 * d)) / k`` for ``k = 10^places``;
sentiment sums are scaled by 10^10 after an exact DECIMAL sum.
"""

NULL_PART = "'_dbt_utils_surrogate_key_null_'"


def _round(n: str, d: str, places: int) -> str:
    """n / d rounded half away from zero, for integer n and positive d."""
    k = 10 ** places
    return (f"(CASE WHEN ({d}) > 0 THEN sign({n}) * ((2 * {k} * abs({n}) + ({d})) // (2 * ({d})))"
            f" / {k}.0 END)")


def _score_mean(places: int) -> str:
    n = "CAST(sum(CAST(sentiment_score AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)"
    d = "(count(sentiment_score) * 10000000000)"
    return _round(n, d, places)


STG_CTE = """
stg AS (
  SELECT platform, brand, item_id, trim(product_name, ' ') AS product_name, skin_type,
         total_like, formula, time_delivery, price, flash_sale, rating,
         trim(comment, ' ') AS comment, trim(reviewer_name, ' ') AS reviewer_name, review_time,
         sentiment_score, sentiment_label, review_date, year_month
  FROM staged_reviews
  WHERE comment IS NOT NULL AND length(trim(comment, ' ')) > 3 AND rating BETWEEN 1 AND 5
)"""

DIM_CTE = STG_CTE + f""",
dim_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY item_id, platform
                            ORDER BY review_time DESC NULLS FIRST, brand DESC NULLS LAST,
                                     product_name DESC NULLS LAST, skin_type DESC NULLS LAST,
                                     formula DESC NULLS LAST) AS rn,
         min(review_date) OVER (PARTITION BY item_id, platform) AS first_seen_date,
         max(review_date) OVER (PARTITION BY item_id, platform) AS last_seen_date
  FROM stg WHERE item_id IS NOT NULL
),
dim AS (
  SELECT md5(CAST(item_id AS VARCHAR) || '-' || coalesce(platform, {NULL_PART})) AS product_key,
         item_id, platform, brand, product_name, skin_type, formula, first_seen_date,
         last_seen_date
  FROM dim_ranked WHERE rn = 1
)"""

FACT_CTE = DIM_CTE + f""",
fact AS (
  SELECT md5(coalesce(s.platform, {NULL_PART}) || '-' ||
             coalesce(CAST(s.item_id AS VARCHAR), {NULL_PART}) || '-' ||
             coalesce(s.reviewer_name, {NULL_PART}) || '-' ||
             coalesce(CAST(s.review_time AS VARCHAR), {NULL_PART})) AS review_key,
         d.product_key, s.platform, s.item_id, s.rating, s.sentiment_score, s.sentiment_label,
         s.total_like, s.time_delivery, s.price, s.flash_sale, s.review_time, s.review_date,
         s.year_month, s.reviewer_name, s.comment
  FROM stg s LEFT JOIN dim d ON d.item_id = s.item_id AND d.platform = s.platform
),
joined AS (
  SELECT f.*, d.product_name AS dim_product_name, d.brand AS dim_brand,
         d.formula AS dim_formula
  FROM fact f JOIN dim d USING (product_key)
)"""

MEASURES = f"""count(*) AS total_reviews,
       {_round("sum(rating)", "count(*)", 2)} AS avg_rating,
       {_score_mean(4)} AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       {_round("100 * count(*) FILTER (WHERE sentiment_label = 'positive')", "count(*)", 2)}
         AS positive_pct"""

STG_REVIEWS_SQL = "WITH" + STG_CTE + " SELECT * FROM stg"

DIM_PRODUCT_SQL = "WITH" + DIM_CTE + " SELECT * FROM dim"

FACT_REVIEWS_SQL = "WITH" + FACT_CTE + " SELECT * FROM fact"

MART_DAILY_SENTIMENT_SQL = "WITH" + FACT_CTE + f"""
SELECT review_date AS report_date, platform, dim_product_name AS product_name, {MEASURES}
FROM joined GROUP BY review_date, platform, dim_product_name"""

MART_PRODUCT_SUMMARY_SQL = "WITH" + FACT_CTE + f"""
SELECT dim_product_name AS product_name, platform, {MEASURES},
       min(review_date) AS first_review_date, max(review_date) AS last_review_date,
       sum(total_like) AS total_helpful_votes
FROM joined GROUP BY dim_product_name, platform"""

MART_RATING_DISTRIBUTION_SQL = "WITH" + FACT_CTE + f""",
counts AS (
  SELECT dim_product_name AS product_name, platform, rating, count(*) AS review_count
  FROM joined GROUP BY ALL
)
SELECT product_name, platform, rating, review_count,
       {_round("100 * review_count", "sum(review_count) OVER (PARTITION BY product_name, platform)", 2)}
         AS pct_of_total
FROM counts"""

PRODUCT_SCORECARD_SQL = "WITH" + FACT_CTE + f""",
per_product AS (
  SELECT product_key, {MEASURES},
         count(*) FILTER (WHERE rating = 1) AS rating_1, count(*) FILTER (WHERE rating = 2) AS rating_2,
         count(*) FILTER (WHERE rating = 3) AS rating_3, count(*) FILTER (WHERE rating = 4) AS rating_4,
         count(*) FILTER (WHERE rating = 5) AS rating_5,
         count(*) FILTER (WHERE sentiment_label = 'negative'
                          AND (contains(lower(comment), 'fake') OR contains(lower(comment), 'hàng giả')))
           AS counterfeit_mentions
  FROM fact WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT p.product_key, d.item_id, d.platform, d.brand, d.product_name, p.total_reviews,
       p.avg_rating, p.avg_sentiment, p.positive_pct, p.rating_1, p.rating_2, p.rating_3,
       p.rating_4, p.rating_5, p.counterfeit_mentions
FROM per_product p JOIN dim d USING (product_key)"""

ORDER_MARTS_SQL = f"""
SELECT 'mart_daily_sentiment' AS mart, rank() OVER (ORDER BY report_date DESC NULLS FIRST, total_reviews DESC) AS position,
       report_date, product_name, platform, NULL AS rating, total_reviews AS review_count
FROM ({MART_DAILY_SENTIMENT_SQL})
UNION ALL
SELECT 'mart_product_summary', rank() OVER (ORDER BY total_reviews DESC), NULL, product_name, platform, NULL, total_reviews
FROM ({MART_PRODUCT_SUMMARY_SQL})
UNION ALL
SELECT 'mart_rating_distribution',
       rank() OVER (ORDER BY product_name ASC NULLS LAST, platform ASC NULLS LAST, rating DESC),
       NULL, product_name, platform, rating, review_count
FROM ({MART_RATING_DISTRIBUTION_SQL})"""
