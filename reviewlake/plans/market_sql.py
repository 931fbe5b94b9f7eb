"""Reference SQL (DuckDB dialect) stating what the alerts and brand comparisons return."""

from reviewlake.plans.warehouse_sql import FACT_CTE, _round

NEGATIVE_SURGE_ALERTS_SQL = "WITH" + FACT_CTE + """,
days AS (SELECT DISTINCT product_key, review_date AS d FROM joined WHERE review_date IS NOT NULL),
counted AS (
  SELECT product_key, d AS review_date, any_value(dim_product_name) AS product_name, any_value(platform) AS platform,
         count(*) FILTER (WHERE review_date > d - 7) AS recent_reviews,
         count(*) FILTER (WHERE review_date > d - 7 AND sentiment_label = 'negative') AS recent_negatives,
         count(*) FILTER (WHERE review_date <= d - 7) AS baseline_reviews,
         count(*) FILTER (WHERE review_date <= d - 7 AND sentiment_label = 'negative') AS baseline_negatives
  FROM days JOIN joined USING (product_key) WHERE review_date BETWEEN d - 34 AND d GROUP BY product_key, d
)
SELECT product_key, product_name, platform, review_date, recent_reviews, recent_negatives, baseline_reviews,
       baseline_negatives
FROM counted WHERE recent_reviews >= 5 AND baseline_reviews >= 5
  AND 5 * (recent_negatives * baseline_reviews - baseline_negatives * recent_reviews)
      >= recent_reviews * baseline_reviews"""

COMPLAINT_PHRASES_SQL = "WITH" + FACT_CTE + f""",
reviews AS (
  SELECT row_number() OVER () AS id, dim_brand AS brand, coalesce(sentiment_label = 'negative', false) AS negative,
         regexp_extract_all(lower(nfc_normalize(comment)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS w
  FROM joined
),
totals AS (SELECT brand, count(*) FILTER (WHERE negative) AS n, count(*) FILTER (WHERE NOT negative) AS o
           FROM reviews GROUP BY brand),
held AS (SELECT DISTINCT id, brand, negative, w[i] || ' ' || w[i + 1] AS phrase
         FROM (SELECT *, unnest(range(1, len(w))) AS i FROM reviews)),
counts AS (SELECT brand, phrase, count(*) FILTER (WHERE negative) AS neg, count(*) FILTER (WHERE NOT negative) AS oth
           FROM held GROUP BY brand, phrase),
excess AS (
  SELECT c.*, CASE WHEN o > 0 THEN neg * o - oth * n ELSE neg END AS above, CASE WHEN o > 0 THEN n * o ELSE n END AS whole
  FROM counts c JOIN totals t ON c.brand IS NOT DISTINCT FROM t.brand
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY above DESC, phrase) AS rank FROM excess WHERE above > 0)
SELECT brand, rank, phrase, neg, oth, {_round("100 * above", "whole", 2)} AS excess_pct FROM ranked WHERE rank <= 20"""
