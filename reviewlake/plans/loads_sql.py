"""Reference SQL (DuckDB dialect) stating what the load, archive, streaming
and batching jobs return."""

from reviewlake.plans.ingest_sql import ALIGNED_CTE, GATED_CTE, SURVIVOR_TIES
from reviewlake.plans.insights_sql import LEXICON_CASE

STAGING_SELECT = f"""
SELECT platform, brand, item_id, product_name, skin_type, total_like, formula, time_delivery,
       price, flash_sale, CAST(rating AS SMALLINT) AS rating, comment, reviewer_name, review_time,
       CASE {LEXICON_CASE} WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END
         AS sentiment_score,
       {LEXICON_CASE} AS sentiment_label,
       CAST(review_time AS DATE) AS review_date, strftime(review_time, '%Y-%m') AS year_month"""

NOT_STAGED = """
NOT EXISTS (
  SELECT 1 FROM staged_reviews s
  WHERE s.platform IS NOT DISTINCT FROM g.platform AND s.item_id IS NOT DISTINCT FROM g.item_id
    AND trim(s.reviewer_name, ' ') IS NOT DISTINCT FROM trim(g.reviewer_name, ' ')
    AND s.review_time IS NOT DISTINCT FROM g.review_time)"""

LOAD_REVIEWS_FULL_SQL = "WITH" + GATED_CTE + STAGING_SELECT + " FROM gated"

# Per-landing-day survivors that pass the gate.
DAILY_PASSING_CTE = ALIGNED_CTE + """,
day_ranked AS (
  SELECT * REPLACE (trim(comment, ' ') AS comment),
         row_number() OVER (
           PARTITION BY platform, ingest_date, item_id, trim(reviewer_name, ' '), review_time
           ORDER BY """ + SURVIVOR_TIES.replace("comment DESC", "trim(comment, ' ') DESC") + """) AS rn
  FROM aligned
),
daily AS (
  SELECT * EXCLUDE (rn) FROM day_ranked
  WHERE rn = 1 AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(comment) > 3
)"""

LOAD_REVIEWS_INCREMENTAL_SQL = "WITH" + DAILY_PASSING_CTE + STAGING_SELECT + """
FROM daily g WHERE ingest_date = DATE '2025-05-31' AND""" + NOT_STAGED

# A run of daily loads appends each unseen review from its earliest landing
# day whose same-day survivor passes the gate.
INGEST_ON_ARRIVAL_SQL = "WITH" + DAILY_PASSING_CTE + """,
first_day AS (
  SELECT *, row_number() OVER (
      PARTITION BY platform, item_id, trim(reviewer_name, ' '), review_time
      ORDER BY ingest_date) AS first_rn
  FROM daily
)""" + STAGING_SELECT + """
FROM first_day g WHERE first_rn = 1 AND""" + NOT_STAGED

ARCHIVE_OLD_REVIEWS_SQL = """
SELECT * FROM staged_reviews WHERE review_date < DATE '2025-06-01' - INTERVAL 30 DAY"""

RECRAWL_DUE_PRODUCTS_SQL = """
WITH products AS (
  SELECT DISTINCT platform, trim(CAST(item_id AS VARCHAR), ' ') AS item_id
  FROM shopee_reviews_raw WHERE item_id IS NOT NULL
  UNION
  SELECT DISTINCT platform, trim(item_id, ' ') FROM lazada_reviews_raw WHERE item_id IS NOT NULL
),
last AS (
  SELECT platform, trim(item_id, ' ') AS item_id, max(crawled_at) AS last_crawled_at
  FROM crawl_checkpoints GROUP BY ALL
)
SELECT p.platform, p.item_id, l.last_crawled_at,
       l.last_crawled_at IS NULL
         OR l.last_crawled_at <= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 23 HOUR AS due
FROM products p LEFT JOIN last l USING (platform, item_id)"""

BUILD_LABEL_BATCHES_SQL = "WITH" + GATED_CTE + """,
numbered AS (
  SELECT md5(concat_ws('', platform, CAST(item_id AS VARCHAR), reviewer_name,
                       CAST(review_time AS VARCHAR))) AS fp, comment,
         row_number() OVER (
           ORDER BY md5(concat_ws('', platform, CAST(item_id AS VARCHAR), reviewer_name,
                                  CAST(review_time AS VARCHAR))) ASC NULLS FIRST,
                    platform ASC NULLS FIRST, item_id ASC NULLS FIRST,
                    reviewer_name ASC NULLS FIRST, review_time ASC NULLS FIRST) - 1 AS row_no
  FROM gated
)
SELECT CAST(row_no // 50 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS review_count,
       list(fp ORDER BY row_no) AS review_fingerprints,
       string_agg(CAST(row_no % 50 + 1 AS VARCHAR) || '. ' || coalesce(comment, ''), chr(10)
                  ORDER BY row_no) AS numbered_list
FROM numbered GROUP BY row_no // 50"""

REPAIR_STAGING_SQL = f"""
WITH fixed AS (
  SELECT * REPLACE (
    trim(comment, ' ') AS comment, CAST(review_time AS DATE) AS review_date, strftime(review_time, '%Y-%m') AS year_month,
    CASE WHEN lower(trim(sentiment_label, ' ')) IN ('positive', 'negative', 'neutral')
         THEN lower(trim(sentiment_label, ' ')) ELSE {LEXICON_CASE} END AS sentiment_label,
    CASE WHEN sentiment_label IN ('positive', 'negative', 'neutral') THEN sentiment_score END AS sentiment_score)
  FROM staged_reviews
),
scored AS (
  SELECT * REPLACE (coalesce(sentiment_score, CASE sentiment_label WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0
                             ELSE 0.0 END) AS sentiment_score)
  FROM fixed WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(comment) > 3
)
SELECT * FROM scored
QUALIFY row_number() OVER (
  PARTITION BY platform, item_id, trim(reviewer_name, ' '), review_time
  ORDER BY total_like DESC NULLS LAST, comment DESC, rating DESC, sentiment_label DESC, sentiment_score DESC,
           brand DESC NULLS LAST, product_name DESC NULLS LAST, skin_type DESC NULLS LAST, formula DESC NULLS LAST,
           time_delivery DESC NULLS LAST, price DESC NULLS LAST, flash_sale DESC NULLS LAST,
           reviewer_name DESC NULLS LAST) = 1"""
