"""DuckDB reference queries that the tests use to verify the data quality checks in `quality`."""

from tillhouse.plans.deliveries_sql import VALID_LINES
from tillhouse.tables import STAGING

_BAD_EMAIL = (
    r"NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+')"
)
_BAD_PRICE = "price < 0.01"
_BAD_QUANTITY = "quantity NOT BETWEEN 1 AND 1000"
_BAD_COUNTS = f"""
    count(*) FILTER ({_BAD_EMAIL}) AS bad_emails, count(*) FILTER ({_BAD_PRICE}) AS bad_prices,
    count(*) FILTER ({_BAD_QUANTITY}) AS bad_quantities
"""

_VALIDATION = f"""
WITH staged AS (
    SELECT * FROM stg_raw_sales WHERE {{scope}}
), names AS (
    SELECT column_name, expected FROM (DESCRIBE stg_raw_sales)
    FULL JOIN (SELECT unnest({STAGING.columns}) AS expected) ON column_name = expected
), results (rule_name, checked, unexpected, by_row) AS (
    SELECT 'transaction_id_not_null', count(*), count(*) - count(transaction_id), true FROM staged
    UNION ALL SELECT 'email_format', count(email), count(*) FILTER ({_BAD_EMAIL}), true FROM staged
    UNION ALL SELECT 'price_min', count(price), count(*) FILTER ({_BAD_PRICE}), true FROM staged
    UNION ALL SELECT 'quantity_range', count(quantity), count(*) FILTER ({_BAD_QUANTITY}), true FROM staged
    UNION ALL SELECT 'date_format', count(transaction_date),
        count(*) FILTER (year(transaction_date) NOT BETWEEN 0 AND 9999), true FROM staged
    UNION ALL SELECT 'transaction_id_distinct', count(DISTINCT transaction_id), 0, false FROM staged
    UNION ALL SELECT 'column_set', count(column_name),
        count(*) FILTER (column_name IS DISTINCT FROM expected), false FROM names
)
SELECT rule_name, checked, unexpected,
       CASE WHEN by_row THEN 100 * unexpected / nullif(checked, 0) END AS unexpected_percent,
       unexpected = 0 AS success, bool_and(unexpected = 0) OVER () AS suite_success
FROM results
"""
STAGING_VALIDATION = _VALIDATION.format(scope="true")
NEWEST_DAY_VALIDATION = _VALIDATION.format(
    scope="transaction_date = (SELECT max(transaction_date) FROM stg_raw_sales)"
)

QUALITY_BY_DAY = f"""
SELECT transaction_date, count(*) AS row_count, count(*) - count(transaction_id) AS null_ids,
       count(DISTINCT transaction_id) AS distinct_ids, {_BAD_COUNTS},
       null_ids + bad_emails + bad_prices + bad_quantities = 0 AS success,
       coalesce(transaction_date = max(transaction_date) OVER (), false) AS is_latest
FROM stg_raw_sales GROUP BY transaction_date
"""

FILE_VALIDATION = f"""
SELECT file_name, count(line_id) AS valid_rows, {_BAD_COUNTS},
       min(line_id) FILTER ({_BAD_EMAIL} OR {_BAD_PRICE} OR {_BAD_QUANTITY}) AS first_bad_line,
       bad_emails + bad_prices + bad_quantities = 0 AS passed
FROM (SELECT DISTINCT file_name FROM raw_sales) LEFT JOIN ({VALID_LINES}) USING (file_name) GROUP BY file_name
"""

RULE_VIOLATIONS = f"""
SELECT raw_id, 'transaction_id_not_null' AS rule_name, transaction_id, transaction_id AS bad_value
FROM stg_raw_sales WHERE transaction_id IS NULL
UNION ALL SELECT raw_id, 'transaction_id_unique', transaction_id, transaction_id FROM stg_raw_sales
    WHERE transaction_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
UNION ALL SELECT raw_id, 'email_format', transaction_id, email FROM stg_raw_sales WHERE {_BAD_EMAIL}
UNION ALL SELECT raw_id, 'price_min', transaction_id, price::VARCHAR FROM stg_raw_sales WHERE {_BAD_PRICE}
UNION ALL SELECT raw_id, 'quantity_range', transaction_id, quantity::VARCHAR FROM stg_raw_sales
    WHERE {_BAD_QUANTITY}
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT raw_id, product_id, price FROM stg_raw_sales WHERE product_id IS NOT NULL AND price >= 0.01
), usual AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price, count(*) AS product_rows
    FROM priced GROUP BY product_id HAVING count(*) >= 3
)
SELECT *, CASE WHEN price < usual_price THEN 'low' ELSE 'high' END AS direction
FROM priced JOIN usual USING (product_id) WHERE 3 * price < usual_price OR price > 3 * usual_price
"""

CONSTRAINT_REPORT = """
WITH sales AS (
    SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS repeated,
           customer_sk IN (SELECT customer_sk FROM dim_customer) AS has_customer,
           product_sk IN (SELECT product_sk FROM dim_product) AS has_product
    FROM fact_sales
), customers AS (
    SELECT *, is_current AND sum(is_current::INT) OVER (PARTITION BY customer_id) > 1 AS rival FROM dim_customer
), products AS (
    SELECT *, is_current AND sum(is_current::INT) OVER (PARTITION BY product_id) > 1 AS rival FROM dim_product
), checks (check_name, checked, violations) AS (
    SELECT 'fact_not_null', count(*), count(*) - (SELECT count(*) FROM fact_sales WHERE COLUMNS(*) IS NOT NULL)
        FROM sales
    UNION ALL SELECT 'transaction_unique', count(*), count(*) FILTER (repeated) FROM sales
    UNION ALL SELECT 'fact_positive', count(*), count(*) FILTER (amount < 0.01 OR quantity < 1) FROM sales
    UNION ALL SELECT 'customer_exists', count(*), count(*) FILTER (has_customer IS NOT TRUE) FROM sales
    UNION ALL SELECT 'product_exists', count(*), count(*) FILTER (has_product IS NOT TRUE) FROM sales
    UNION ALL SELECT 'customer_not_null', count(*),
        count(*) - (SELECT count(*) FROM dim_customer WHERE COLUMNS(* EXCLUDE (end_date)) IS NOT NULL)
        FROM customers
    UNION ALL SELECT 'customer_one_current', count(*), count(*) FILTER (rival) FROM customers
    UNION ALL SELECT 'product_not_null', count(*),
        count(*) - (SELECT count(*) FROM dim_product WHERE COLUMNS(* EXCLUDE (end_date)) IS NOT NULL)
        FROM products
    UNION ALL SELECT 'product_one_current', count(*), count(*) FILTER (rival) FROM products
    UNION ALL SELECT 'price_min', count(*), count(*) FILTER (price < 0.01) FROM products
    UNION ALL SELECT 'status_known', count(*), count(*) FILTER (status NOT IN ('success', 'failed')) FROM etl_stats
    UNION ALL SELECT 'ledger_complete', count(*),
        count(*) FILTER (file_name IS NULL OR status IS NULL OR processed_at IS NULL) FROM etl_stats
)
SELECT *, violations = 0 AS passed FROM checks
"""

HISTORY_PROBLEMS = """
WITH versions AS (
    SELECT 'customer' AS dimension, customer_sk AS version_sk, customer_id AS natural_id,
           [first_name, city, email] AS state, start_date, end_date, is_current
    FROM dim_customer
    UNION ALL
    SELECT 'product', product_sk, product_id, [name, price::VARCHAR, category], start_date, end_date, is_current
    FROM dim_product
), chained AS (
    SELECT *, lag(state) OVER chain AS earlier_state, lead(start_date) OVER chain AS next_start
    FROM versions WINDOW chain AS (PARTITION BY dimension, natural_id ORDER BY version_sk)
), found AS (
    SELECT dimension, version_sk, unnest([
        CASE WHEN end_date = start_date THEN 'zero_length' END,
        CASE WHEN end_date < start_date THEN 'reversed' END,
        CASE WHEN next_start IS NOT NULL AND end_date IS DISTINCT FROM next_start THEN 'broken_link' END,
        CASE WHEN is_current = (next_start IS NOT NULL) THEN 'wrong_flag' END,
        CASE WHEN state = earlier_state THEN 'unchanged' END
    ]) AS problem, natural_id
    FROM chained
    UNION
    SELECT dimension, this.version_sk, 'overlap', natural_id
    FROM versions this JOIN versions other USING (dimension, natural_id)
    WHERE this.version_sk <> other.version_sk AND greatest(this.start_date, other.start_date)
        < least(coalesce(this.end_date, 'infinity'), coalesce(other.end_date, 'infinity'))
)
SELECT * FROM found WHERE problem IS NOT NULL
"""

INCONSISTENT_SALES = """
WITH compared AS (
    SELECT sale_id, transaction_id, amount, price::DECIMAL(38, 2) * quantity AS expected_amount,
           amount - expected_amount AS difference,
           (c.start_date <= sale_date AND (c.end_date IS NULL OR c.end_date > sale_date)) IS TRUE AS customer_valid,
           (p.start_date <= sale_date AND (p.end_date IS NULL OR p.end_date > sale_date)) IS TRUE AS product_valid
    FROM fact_sales LEFT JOIN dim_customer c USING (customer_sk) LEFT JOIN dim_product p USING (product_sk)
)
SELECT * FROM compared WHERE difference <> 0 OR NOT customer_valid OR NOT product_valid
"""
