"""DuckDB reference queries for the rule-based phone number reports."""

from stowline.plans.sql_parts import (
    CUSTOMER_COLUMNS,
    is_phone,
    count_phones,
    redacted_text,
)

PHONE_DETECTION_REPORT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, 'PHONE_NUMBER' AS entity_type,
               count({column}) AS filled_cells,
               count(*) FILTER ({is_phone(column)}) AS phone_cells,
               coalesce(sum({count_phones(column)}) FILTER (NOT {is_phone(column)}), 0)::BIGINT
                   AS embedded_numbers
        FROM trade_customers""" for column in CUSTOMER_COLUMNS
)

REDACTED_REVIEW_TEXTS = f"""
SELECT num, {redacted_text("r.review_headline")} AS review_headline,
       {redacted_text("r.review_body")} AS review_body,
       ({count_phones("r.review_headline")} + {count_phones("r.review_body")})::INT AS phone_count
FROM product_reviews r
"""
