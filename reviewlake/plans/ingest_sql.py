"""Reference SQL (DuckDB dialect) stating what the ingest jobs return.

Each constant is a complete statement over the project's tables registered as
views under their own names.  Tests run it next to the Spark job and compare
the rows; it is a specification, not an execution path.
"""

# Both raw sources with shared, typed columns (alphabetical order).
ALIGNED_CTE = """
aligned AS (
  SELECT brand, comment, flash_sale, formula, CAST(NULL AS INTEGER) AS helpful_count,
         ingest_date, CAST(NULL AS BOOLEAN) AS is_verified_purchase, item_id, platform, price,
         product_name, rating, review_time, reviewer_name, CAST(NULL AS TIMESTAMP) AS scraped_at,
         skin_type, time_delivery, total_like
  FROM shopee_reviews_raw
  UNION ALL
  SELECT NULL, comment, NULL, NULL, helpful_count, ingest_date, is_verified_purchase,
         CASE WHEN regexp_full_match(item_id, '[0-9]+') THEN TRY_CAST(item_id AS BIGINT) END,
         platform, NULL, product_name, rating, review_time, reviewer_name, scraped_at,
         NULL, NULL, NULL
  FROM lazada_reviews_raw
)"""

# Order of copies after the landing date: most likes, then every other
# column, greatest first, nulls last.
SURVIVOR_TIES = """total_like DESC NULLS LAST,
             brand DESC NULLS LAST, comment DESC NULLS LAST, flash_sale DESC NULLS LAST,
             formula DESC NULLS LAST, helpful_count DESC NULLS LAST,
             is_verified_purchase DESC NULLS LAST, item_id DESC NULLS LAST,
             platform DESC NULLS LAST, price DESC NULLS LAST, product_name DESC NULLS LAST,
             rating DESC NULLS LAST, review_time DESC NULLS LAST, reviewer_name DESC NULLS LAST,
             scraped_at DESC NULLS LAST, skin_type DESC NULLS LAST,
             time_delivery DESC NULLS LAST"""

# One row per natural key; ties beyond (ingest_date, total_like) are broken by
# the remaining columns, greatest first, so both engines keep the same copy.
CLEANED_CTE = ALIGNED_CTE + """,
enriched AS (
  SELECT * REPLACE (trim(comment, ' ') AS comment),
         CAST(review_time AS DATE) AS review_date,
         strftime(review_time, '%Y-%m') AS year_month
  FROM aligned
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY platform, item_id, trim(reviewer_name, ' '), review_time
    ORDER BY ingest_date DESC NULLS LAST, """ + SURVIVOR_TIES + """) AS rn
  FROM enriched
),
cleaned AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""

GATED_CTE = CLEANED_CTE + """,
tagged AS (
  SELECT *, list_filter([
      CASE WHEN item_id IS NULL THEN 'null_item_id' END,
      CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
      CASE WHEN comment IS NULL OR length(comment) <= 3 THEN 'short_comment' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM cleaned
),
gated AS (SELECT * EXCLUDE (reject_reasons) FROM tagged WHERE len(reject_reasons) = 0),
quarantined AS (SELECT * FROM tagged WHERE len(reject_reasons) > 0)"""

UNION_ALIGNED_SQL = "WITH" + ALIGNED_CTE + " SELECT * FROM aligned"

CLEAN_AND_ENRICH_SQL = "WITH" + CLEANED_CTE + " SELECT * FROM cleaned"

QUALITY_GATE_SQL = "WITH" + GATED_CTE + " SELECT * FROM gated"

QUARANTINE_ROWS_SQL = "WITH" + GATED_CTE + " SELECT * FROM quarantined"

QUARANTINE_SUMMARY_SQL = "WITH" + GATED_CTE + """,
reasons AS (SELECT platform, unnest(reject_reasons) AS reason FROM quarantined),
totals AS (SELECT platform, count(*) AS total FROM cleaned GROUP BY platform)
SELECT r.platform, r.reason, count(*) AS rows,
       ((20000 * count(*) + any_value(t.total)) // (2 * any_value(t.total))) / 100.0 AS share_pct
FROM reasons r JOIN totals t USING (platform)
GROUP BY r.platform, r.reason"""

RUN_COUNTS_SQL = "WITH" + ALIGNED_CTE + """,
enriched AS (
  SELECT * REPLACE (trim(comment, ' ') AS comment) FROM aligned
),
daily AS (
  SELECT *, row_number() OVER (
    PARTITION BY platform, ingest_date, item_id, trim(reviewer_name, ' '), review_time
    ORDER BY """ + SURVIVOR_TIES + """) AS rn
  FROM enriched
),
kept AS (
  SELECT platform, ingest_date, count(*) AS rows_unique,
         count(*) FILTER (WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
                          AND length(comment) > 3) AS rows_passed
  FROM daily WHERE rn = 1 GROUP BY platform, ingest_date
),
raw_counts AS (SELECT platform, ingest_date, count(*) AS rows_read FROM aligned
               GROUP BY platform, ingest_date)
SELECT r.platform, r.ingest_date, r.rows_read, k.rows_unique, k.rows_passed,
       k.rows_unique - k.rows_passed AS rows_rejected
FROM raw_counts r JOIN kept k USING (platform, ingest_date)"""

LATE_ARRIVAL_REPORT_SQL = "WITH" + ALIGNED_CTE + """
SELECT platform, ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE review_time IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE ingest_date - CAST(review_time AS DATE) > 7) AS late_rows,
       CAST(max(ingest_date - CAST(review_time AS DATE)) AS INTEGER) AS max_lag_days
FROM aligned GROUP BY platform, ingest_date"""

FINGERPRINT_CTE = """
fp AS (
  SELECT *, md5(concat_ws('', platform, CAST(item_id AS VARCHAR), reviewer_name,
                          CAST(review_time AS VARCHAR))) AS review_fingerprint
  FROM staged_reviews
)"""

REVIEW_FINGERPRINT_SQL = "WITH" + FINGERPRINT_CTE + """
SELECT review_fingerprint, count(*) AS row_count FROM fp GROUP BY review_fingerprint"""

FINGERPRINT_COLLISIONS_SQL = "WITH" + FINGERPRINT_CTE + """
SELECT review_fingerprint,
       count(DISTINCT (platform, item_id, reviewer_name, review_time)) AS distinct_keys,
       count(*) AS rows
FROM fp GROUP BY review_fingerprint
HAVING count(DISTINCT (platform, item_id, reviewer_name, review_time)) > 1"""

DEDUP_AGAINST_EXISTING_SQL = "WITH" + GATED_CTE + """
SELECT g.platform, g.item_id, g.reviewer_name, g.review_time, g.ingest_date
FROM gated g
WHERE NOT EXISTS (
  SELECT 1 FROM staged_reviews s
  WHERE s.platform IS NOT DISTINCT FROM g.platform
    AND s.item_id IS NOT DISTINCT FROM g.item_id
    AND trim(s.reviewer_name, ' ') IS NOT DISTINCT FROM trim(g.reviewer_name, ' ')
    AND s.review_time IS NOT DISTINCT FROM g.review_time)"""
