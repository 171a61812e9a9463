"""DuckDB reference queries for the review reports."""

from stowline.plans.sql_parts import REVIEW_DATE

_DEDUPLICATED_REVIEWS = """(
SELECT * FROM product_reviews
QUALIFY review_id IS NULL OR num = min(num) OVER (PARTITION BY review_id))"""

REVIEW_PRODUCT_RATINGS = f"""
SELECT product_id, count(*) AS review_count, count(stars) AS rated_count, avg(stars) AS avg_stars,
       count(*) FILTER (verified_purchase LIKE '1%') AS verified_count,
       coalesce(sum(try_cast(helpful_votes AS INT))
                FILTER (regexp_full_match(helpful_votes, '[0-9]{{1,9}}')), 0)::BIGINT
           AS helpful_votes
FROM (SELECT *, list_position(['1', '2', '3', '4', '5'], star_rating) AS stars
      FROM {_DEDUPLICATED_REVIEWS})
WHERE product_id IS NOT NULL GROUP BY product_id
"""

REVIEW_MONTHLY_SENTIMENT = f"""
SELECT *, positive_count / nullif(positive_count + negative_count, 0) AS positive_share
FROM (
    SELECT product_category, date_trunc('month', {REVIEW_DATE})::DATE AS review_month,
           count(*) AS review_count,
           count(*) FILTER (sentiment_grcry = 'positive') AS positive_count,
           count(*) FILTER (sentiment_grcry IN ('negaitve', 'negative')) AS negative_count
    FROM {_DEDUPLICATED_REVIEWS} GROUP BY 1, 2
)
"""
