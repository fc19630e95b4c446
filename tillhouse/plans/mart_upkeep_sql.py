"""DuckDB reference queries that the tests use to verify the stored output of the `mart_upkeep` jobs."""

from tillhouse.plans.marts_sql import ABC_COLUMNS, STAR

ABC_SNAPSHOTS = f"""
WITH revenues AS (
    SELECT day::DATE AS load_date, product_id, sum(amount) AS revenue, (100 * sum(amount))::HUGEINT AS cents
    FROM fact_sales JOIN dim_product USING (product_sk)
    JOIN generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS days (day) ON loaded_at < day
    GROUP BY ALL
), shares AS (
    SELECT *, sum(cents) OVER (PARTITION BY load_date ORDER BY cents DESC) AS ahead,
           sum(cents) OVER (PARTITION BY load_date) AS whole
    FROM revenues
), classes AS (
    SELECT load_date, product_id, revenue, {ABC_COLUMNS} FROM shares
)
SELECT this.*, earlier.abc_category AS previous_category
FROM classes this LEFT JOIN classes earlier
    ON earlier.product_id = this.product_id AND earlier.load_date + INTERVAL 1 MONTH = this.load_date
"""

LATEST_CATEGORY_SNAPSHOT = """
SELECT category, sum(amount) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       DATE '2024-10-01' AS load_date
FROM fact_sales JOIN dim_product USING (product_sk) WHERE loaded_at < DATE '2024-10-01' GROUP BY category
"""

CITY_MART_BY_WRITE_MODE = f"""
WITH sales AS (
    SELECT city, category, sale_date, amount FROM {STAR}
), runs AS (
    SELECT DATE '2024-12-31' AS load_date, city, category, sum(amount) AS revenue, 1 AS written_by
    FROM sales WHERE sale_date < DATE '2024-01-01' GROUP BY city, category
    UNION ALL SELECT DATE '2025-01-01', city, category, sum(amount), 2 FROM sales GROUP BY city, category
    UNION ALL SELECT DATE '2025-01-01', city, category, sum(amount), 3
    FROM sales WHERE sale_date >= DATE '2024-10-01' GROUP BY city, category
)
SELECT 'snapshot' AS write_mode, * FROM runs WHERE written_by <> 2
UNION ALL
SELECT 'upsert', * FROM runs QUALIFY written_by = max(written_by) OVER (PARTITION BY load_date, city, category)
"""

MONTHLY_CITY_SALES = f"""
SELECT date_trunc('month', sale_date)::DATE AS sale_month, city, category, sum(amount) AS revenue,
       sum(quantity)::BIGINT AS units, count(*) AS sale_count,
       max(CASE WHEN loaded_at < DATE '2024-07-01' THEN 1 WHEN loaded_at < DATE '2024-12-01' THEN 2 ELSE 3 END)
           AS last_increment
FROM {STAR} GROUP BY ALL
"""

WIDE_SALES = """
WITH homes AS (
    SELECT customer_id, arg_max(city, customer_sk) AS current_city FROM dim_customer WHERE is_current GROUP BY ALL
), prices AS (
    SELECT product_id, arg_max(price, product_sk) AS current_price FROM dim_product WHERE is_current GROUP BY ALL
)
SELECT sale_id, transaction_id, sale_date, date_trunc('month', sale_date)::DATE AS sale_month, amount, quantity,
       customer_id, city, current_city, product_id, name AS product_name, category, price AS list_price,
       current_price
FROM fact_sales LEFT JOIN dim_customer USING (customer_sk) LEFT JOIN dim_product USING (product_sk)
LEFT JOIN homes USING (customer_id) LEFT JOIN prices USING (product_id)
"""
