"""DuckDB reference queries for the jobs in `staged_load`. Tests compare job output against these queries."""

from tillhouse.plans.history_sql import (
    CUSTOMERS_AFTER_BATCH,
    PRODUCTS_AFTER_BATCH,
    USABLE_ROWS,
)

_VALID_AT_TRANSACTION_DATE = "start_date <= transaction_date AND (end_date IS NULL OR end_date > transaction_date)"

STAGED_ROW_OUTCOMES = f"""
WITH batch AS ({USABLE_ROWS}), customers AS (
    SELECT raw_id, count(*) AS customer_matches, min(version.city) AS bound_city, min(start_date) AS customer_start
    FROM batch JOIN ({CUSTOMERS_AFTER_BATCH}) version USING (customer_id) WHERE {_VALID_AT_TRANSACTION_DATE} GROUP BY raw_id
), products AS (
    SELECT raw_id, count(*) AS product_matches, min(version.price) AS list_price, min(start_date) AS product_start
    FROM batch JOIN ({PRODUCTS_AFTER_BATCH}) version USING (product_id) WHERE {_VALID_AT_TRANSACTION_DATE} GROUP BY raw_id
), judged AS (
    SELECT *, price::DECIMAL(38, 2) * quantity AS value,
           CASE WHEN raw_id NOT IN (SELECT raw_id FROM batch) THEN 'unusable'
                WHEN raw_id NOT IN (SELECT max(raw_id) FROM batch GROUP BY transaction_id) THEN 'duplicate'
                WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'already_loaded'
                WHEN value NOT BETWEEN 0.01 AND 99999999.99 THEN 'bad_amount'
                WHEN customer_matches IS NULL OR product_matches IS NULL THEN 'no_version'
                WHEN customer_matches > 1 OR product_matches > 1 THEN 'many_versions'
                ELSE 'loaded' END AS outcome
    FROM stg_raw_sales LEFT JOIN customers USING (raw_id) LEFT JOIN products USING (raw_id)
)
SELECT raw_id, transaction_id, outcome, value::DECIMAL(10, 2) AS amount, bound_city AS city, customer_start,
       list_price, product_start
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT raw_id, transaction_id, outcome FROM judged WHERE outcome <> 'loaded'
"""
