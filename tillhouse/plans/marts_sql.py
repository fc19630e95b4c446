"""DuckDB reference queries that the tests use to verify the `marts` jobs."""

STAR = "fact_sales JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)"

# Expects cumulative (`ahead`) and total (`whole`) revenue in cents. The share is rounded half up, but the
# ABC class uses the unrounded share.
ABC_COLUMNS = """
    (((20000 * ahead + whole) // (2 * whole))::DECIMAL(10, 0) * 0.0001)::DECIMAL(5, 4) AS running_share,
    CASE WHEN 100 * ahead <= 80 * whole THEN 'A' WHEN 100 * ahead <= 95 * whole THEN 'B' ELSE 'C' END
        AS abc_category
"""

ABC_ANALYSIS = f"""
WITH revenues AS (
    SELECT product_id, sum(amount) AS revenue, (100 * sum(amount))::HUGEINT AS cents
    FROM fact_sales JOIN dim_product USING (product_sk) GROUP BY product_id
), shares AS (
    SELECT *, sum(cents) OVER (ORDER BY cents DESC) AS ahead, sum(cents) OVER () AS whole FROM revenues
)
SELECT product_id, revenue, {ABC_COLUMNS}, DATE '2025-01-01' AS load_date FROM shares
"""

CATEGORY_SALES = """
SELECT category, sum(amount) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       DATE '2025-01-01' AS load_date
FROM fact_sales JOIN dim_product USING (product_sk) GROUP BY category
"""

CATEGORY_SALES_DAILY = """
SELECT category, sale_date, sum(amount) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       DATE '2025-01-01' AS load_date
FROM fact_sales JOIN dim_product USING (product_sk) GROUP BY category, sale_date
"""

PRICE_ELASTICITY = """
WITH periods AS (
    SELECT product_id, name, price, is_current, start_date::DATE AS price_start,
           coalesce(end_date::DATE, DATE '2025-01-01') AS price_end, sum(quantity)::BIGINT AS total_sold
    FROM fact_sales JOIN dim_product USING (product_sk)
    WHERE product_id IN (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT *, greatest(price_end - price_start, 1)::INT AS days_on_sale,
       (((200 * total_sold + days_on_sale) // (2 * days_on_sale))::DECIMAL(20, 0) * 0.01)::DECIMAL(38, 2)
           AS sales_per_day,
       DATE '2025-01-01' AS load_date
FROM periods
"""

CUSTOMER_RETENTION = """
WITH buyers AS (
    SELECT count(*) AS sales FROM fact_sales JOIN dim_customer USING (customer_sk) GROUP BY customer_id
), counts AS (
    SELECT count(*) AS total_customers, count(*) FILTER (sales >= 2) AS returned FROM buyers
)
SELECT DATE '2025-01-01' AS load_date, *,
       ((200 * returned + total_customers) // nullif(2 * total_customers, 0))::DECIMAL(10, 2) AS percentage
FROM counts
"""

REVENUE_BY_CITY = f"""
SELECT city, category, sum(amount) AS revenue, DATE '2025-01-01' AS load_date FROM {STAR} GROUP BY city, category
"""

STATUS_AFTER_TWO_LOAD_DATES = f"""
WITH marts (mart, latest_rows, control) AS (
    SELECT 'abc_analysis', count(*), sum(revenue) FROM ({ABC_ANALYSIS})
    UNION ALL SELECT 'category_sales', count(*), sum(total_revenue) FROM ({CATEGORY_SALES})
    UNION ALL SELECT 'price_elasticity', count(*), sum(days_on_sale)::BIGINT
        FROM ({PRICE_ELASTICITY.replace("2025-01-01", "2025-01-02")})
    UNION ALL SELECT 'customer_retention', count(*), sum(returned)::BIGINT FROM ({CUSTOMER_RETENTION})
    UNION ALL SELECT 'revenue_by_city', count(*), sum(revenue) FROM ({REVENUE_BY_CITY})
)
SELECT mart, 2 * latest_rows AS stored_rows,
       CASE WHEN latest_rows > 0 THEN DATE '2025-01-02' END AS latest_load_date,
       latest_rows, coalesce(control, 0)::DECIMAL(38, 2) AS control_total
FROM marts
"""
