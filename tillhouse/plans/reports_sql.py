"""DuckDB reference queries for the jobs in `reports`. Tests compare job output against these queries."""

from tillhouse.plans.marts_sql import STAR

_SALES_CUSTOMER_JOIN = "fact_sales JOIN dim_customer USING (customer_sk)"
_SALES_PRODUCT_JOIN = "fact_sales JOIN dim_product USING (product_sk)"
_MONTH = "date_trunc('month', sale_date)::DATE"

PURCHASE_SEQUENCE = f"""
SELECT sale_id, customer_id, sale_date, row_number() OVER purchases AS purchase_number,
       (sale_date - lag(sale_date) OVER purchases)::INT AS days_since_previous,
       sum(amount) OVER purchases AS running_revenue
FROM {_SALES_CUSTOMER_JOIN} WINDOW purchases AS (PARTITION BY customer_id ORDER BY sale_date, sale_id)
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT customer_id, amount, sale_date, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, {_MONTH}) AS month_offset
    FROM {_SALES_CUSTOMER_JOIN}
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max({_MONTH}) FROM sales))))
               AS month_offset
    FROM sales GROUP BY cohort_month
)
SELECT cohort_month, month_offset::INT AS month_offset, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(amount), 0) AS revenue
FROM grid LEFT JOIN sales USING (cohort_month, month_offset) GROUP BY cohort_month, month_offset, cohort_size
"""

CUSTOMER_LIFECYCLE = f"""
WITH customers AS (
    SELECT list(DISTINCT {_MONTH}) AS months FROM {_SALES_CUSTOMER_JOIN} GROUP BY customer_id
), calendar AS (
    SELECT unnest(generate_series(min({_MONTH}), max({_MONTH}), INTERVAL 1 MONTH))::DATE AS sale_month
    FROM {_SALES_CUSTOMER_JOIN}
), states AS (
    SELECT sale_month, sale_month IN months AS active, (sale_month - INTERVAL 1 MONTH)::DATE IN months AS was_active,
           list_min(months) < sale_month AS known
    FROM calendar JOIN customers ON list_min(months) <= sale_month
)
SELECT sale_month, count(*) FILTER (active) AS active_customers, count(*) FILTER (NOT known) AS new_customers,
       count(*) FILTER (active AND was_active) AS retained,
       count(*) FILTER (active AND known AND NOT was_active) AS won_back,
       count(*) FILTER (was_active AND NOT active) AS lapsed
FROM states GROUP BY sale_month
"""

RFM_SCORES = f"""
WITH profiles AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS frequency, sum(amount) AS revenue
    FROM {_SALES_CUSTOMER_JOIN} GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
"""

CUSTOMER_MOVES = """
WITH steps AS (
    SELECT customer_id, customer_sk, lag(city) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS from_city,
           city AS to_city
    FROM dim_customer
), moves AS (
    SELECT *, lead(customer_sk) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS next_move
    FROM steps WHERE from_city <> to_city
), sales AS (
    SELECT customer_id, customer_sk, amount FROM fact_sales JOIN dim_customer USING (customer_sk)
)
SELECT from_city, to_city, count(DISTINCT moves.customer_sk) AS move_count,
       count(DISTINCT moves.customer_id) AS customer_count, coalesce(sum(amount), 0) AS revenue_after
FROM moves LEFT JOIN sales ON sales.customer_id = moves.customer_id AND sales.customer_sk >= moves.customer_sk
    AND (next_move IS NULL OR sales.customer_sk < next_move)
GROUP BY from_city, to_city
"""

RESTATED_CITY_REVENUE = f"""
WITH homes AS (
    SELECT customer_id, arg_max(city, customer_sk) AS home FROM dim_customer WHERE is_current GROUP BY customer_id
), flows AS (
    SELECT city AS was, coalesce(home, city) AS now, sum(amount) AS amount
    FROM {_SALES_CUSTOMER_JOIN} LEFT JOIN homes USING (customer_id) GROUP BY ALL
), cities AS (
    SELECT was AS city FROM flows UNION SELECT now FROM flows
)
SELECT city, sum(if(was = city, amount, 0)) AS revenue_then, sum(if(now = city, amount, 0)) AS revenue_now,
       sum(if(was <> city, amount, 0)) AS moved_in, sum(if(now <> city, amount, 0)) AS moved_out
FROM cities JOIN flows ON city IN (was, now) GROUP BY city
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM dim_customer WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS next
    FROM emails one JOIN emails other USING (email)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION SELECT customer_id, next FROM reach JOIN links USING (reached)
), sold AS (
    SELECT customer_id AS reached, count(*) AS sales FROM {_SALES_CUSTOMER_JOIN} GROUP BY customer_id
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size, coalesce(sum(sales), 0)::BIGINT AS group_sales
FROM reach LEFT JOIN sold USING (reached) GROUP BY customer_id
"""

NORMALIZED_CITY_REVENUE = f"""
SELECT min(city) AS city, min(category) AS category, sum(amount) AS revenue, count(DISTINCT city) AS city_spellings
FROM {STAR} GROUP BY lower(strip_accents(dim_customer.city)), lower(strip_accents(dim_product.category))
"""

REVENUE_CUBE = f"""
SELECT grouping(sale_month, city, category)::INT AS rolled_up, sale_month, city, category, sum(amount) AS revenue,
       sum(quantity)::BIGINT AS units, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT {_MONTH} AS sale_month, city, category, amount, quantity, customer_id FROM {STAR})
GROUP BY CUBE (sale_month, city, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_CITY = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id))::INT AS place, product_id,
       revenue, revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY city))::DOUBLE AS city_share
FROM (SELECT city, product_id, sum(amount) AS revenue FROM {STAR} GROUP BY ALL) QUALIFY place <= 5
"""

CATEGORY_TREND = f"""
WITH daily AS (
    SELECT category, sale_date, sum(amount) AS amount FROM {_SALES_PRODUCT_JOIN} GROUP BY ALL
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily))::DATE
               AS sale_date
    FROM daily GROUP BY category
), sums AS (
    SELECT category, sale_date, coalesce(amount, 0) AS revenue,
           sum(revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
           sum(revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d
    FROM grid LEFT JOIN daily USING (category, sale_date) WINDOW days AS (PARTITION BY category ORDER BY sale_date)
)
SELECT this.*, past.revenue_28d AS year_ago_28d,
       (this.revenue_28d - past.revenue_28d)::DOUBLE / nullif(past.revenue_28d, 0)::DOUBLE AS growth
FROM sums this LEFT JOIN sums past ON past.category = this.category AND past.sale_date = this.sale_date - 364
"""

LATENESS_BY_DAY = """
WITH sales AS (
    SELECT sale_date, amount, (loaded_at::DATE - sale_date)::INT AS delay,
           100 * sum(amount) OVER (PARTITION BY sale_date ORDER BY delay)
               >= 99 * sum(amount) OVER (PARTITION BY sale_date) AS nearly_complete
    FROM fact_sales
)
SELECT sale_date, count(*) AS sale_count, sum(amount) AS revenue, count(*) FILTER (delay > 1) AS late_count,
       coalesce(sum(amount) FILTER (delay > 1), 0) AS late_revenue, max(delay) AS max_delay,
       min(delay) FILTER (nearly_complete) AS days_to_99
FROM sales GROUP BY sale_date
"""

ABC_XYZ_CLASSES = f"""
WITH monthly AS (
    SELECT category, product_id, {_MONTH} AS month, sum(amount) AS amount, sum(quantity) AS units
    FROM {_SALES_PRODUCT_JOIN} GROUP BY ALL
), grid AS (
    SELECT category, product_id,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM monthly))::DATE AS month
    FROM monthly GROUP BY category, product_id
), items AS (
    SELECT category, product_id, sum(amount) AS revenue,
           stddev_pop(coalesce(units, 0)) / avg(coalesce(units, 0)) AS variation,
           count(*) * sum(units * units) AS squares, sum(units) * sum(units) AS squared
    FROM grid LEFT JOIN monthly USING (category, product_id, month) GROUP BY category, product_id
), shares AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC) AS ahead,
           sum(revenue) OVER (PARTITION BY category) AS whole
    FROM items
)
SELECT category, product_id, revenue,
       CASE WHEN 100 * ahead <= 80 * whole THEN 'A' WHEN 100 * ahead <= 95 * whole THEN 'B' ELSE 'C' END
           AS abc_category,
       variation,
       CASE WHEN 4 * squares <= 5 * squared THEN 'X' WHEN squares <= 2 * squared THEN 'Y' ELSE 'Z' END AS xyz_category
FROM shares
"""

PRICE_CHANGE_RESPONSE = """
WITH versions AS (
    SELECT product_sk, product_id, price, start_date::DATE AS change_date,
           coalesce(end_date::DATE, DATE '2025-01-01') - start_date::DATE AS days, coalesce(sum(quantity), 0) AS units
    FROM dim_product LEFT JOIN fact_sales USING (product_sk) GROUP BY ALL
), steps AS (
    SELECT product_sk, product_id, change_date, lag(price) OVER chain AS old_price, price AS new_price,
           lag(units / days) OVER chain AS old_rate, units / days AS new_rate
    FROM versions WHERE days >= 1 WINDOW chain AS (PARTITION BY product_id ORDER BY product_sk)
)
SELECT *, (new_rate - old_rate) / nullif(new_rate + old_rate, 0)
          / ((new_price - old_price)::DOUBLE / (new_price + old_price)::DOUBLE) AS elasticity
FROM steps WHERE old_price <> new_price
"""

PRICE_VOLUME_BRIDGE = f"""
WITH yearly AS (
    SELECT product_id, sum(if(year(sale_date) = 2023, quantity, 0))::BIGINT AS old_units,
           sum(if(year(sale_date) = 2024, quantity, 0))::BIGINT AS new_units,
           sum(if(year(sale_date) = 2023, amount, 0)) AS old_revenue,
           sum(if(year(sale_date) = 2024, amount, 0)) AS new_revenue
    FROM {_SALES_PRODUCT_JOIN} WHERE year(sale_date) IN (2023, 2024) GROUP BY product_id
), volumes AS (
    SELECT *, CASE WHEN old_units > 0 AND new_units > 0 THEN 0.01 * sign(new_units - old_units) * (
        (2 * abs(new_units - old_units) * (100 * old_revenue)::HUGEINT + old_units) // (2 * old_units)
    )::DECIMAL(30, 0) END AS volume
    FROM yearly
)
SELECT * EXCLUDE (volume), coalesce(volume, 0)::DECIMAL(38, 2) AS volume_effect,
       coalesce(new_revenue - old_revenue - volume, 0) AS price_effect,
       if(volume IS NULL, new_revenue - old_revenue, 0) AS assortment_effect
FROM volumes
"""

_BASKET_ITEMS = f"""
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sale_date, loaded_at) AS basket, product_id FROM {STAR}
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, max(basket) OVER () AS everyone
    FROM ({_BASKET_ITEMS})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       basket_count / a.baskets AS confidence_a, basket_count / b.baskets AS confidence_b,
       basket_count * a.everyone / (a.baskets * b.baskets) AS lift
FROM entries a JOIN entries b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.everyone HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE entries AS ({_BASKET_ITEMS}), grown (items, baskets) AS (
    SELECT [product_id], list(basket) FROM entries GROUP BY product_id HAVING count(*) >= 5
    UNION ALL
    SELECT list_append(items, product_id), list(basket)
    FROM (SELECT items, unnest(baskets) AS basket FROM grown) JOIN entries USING (basket)
    WHERE product_id > items[-1] GROUP BY items, product_id HAVING count(*) >= 5
)
SELECT array_to_string(items, ',') AS products, len(items)::INT AS set_size, len(baskets) AS basket_count,
       NOT EXISTS (SELECT 1 FROM grown larger
                   WHERE len(larger.items) > len(this.items) AND list_has_all(larger.items, this.items)) AS is_maximal
FROM grown this WHERE len(items) > 1
"""

_STATUS_COUNTS = """
    count(*) FILTER (status = 'success') AS success_count, count(*) FILTER (status = 'failed') AS failed_count,
    success_count + failed_count AS total
"""
_ATTEMPTS = """
SELECT *, row_number() OVER (ORDER BY processed_at, id) AS place, status = 'failed' AS failed
FROM etl_stats WHERE processed_at IS NOT NULL AND status IN ('success', 'failed')
"""

DAILY_LOAD_REPORT = f"""
SELECT report_date, {_STATUS_COUNTS}, failed_count = 0 AS all_ok
FROM (SELECT max(processed_at)::DATE AS report_date FROM etl_stats)
LEFT JOIN etl_stats ON processed_at::DATE = report_date GROUP BY report_date
"""

LOAD_REPORT_HISTORY = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(processed_at)::DATE, max(processed_at)::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM etl_stats
), daily AS (
    SELECT report_date, {_STATUS_COUNTS}
    FROM calendar LEFT JOIN etl_stats ON processed_at::DATE = report_date GROUP BY report_date
)
SELECT *, sum(failed_count) OVER week / nullif(sum(total) OVER week, 0) AS failure_rate_7d
FROM daily WINDOW week AS (ORDER BY report_date ROWS 6 PRECEDING)
"""

RETRY_OUTCOMES = f"""
WITH attempts AS (
    SELECT *, min(place) FILTER (failed) OVER (PARTITION BY file_name) AS first_failure
    FROM ({_ATTEMPTS}) WHERE file_name IS NOT NULL
)
SELECT file_name, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       min(processed_at) FILTER (failed) AS first_failed_at,
       min(processed_at) FILTER (NOT failed AND place > first_failure) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS seconds_to_recover,
       last(status ORDER BY place) AS last_status,
       last(error_message[:300] ORDER BY place) FILTER (failed) AS last_error
FROM attempts GROUP BY file_name HAVING failures > 0
"""

FAILURE_STREAKS = f"""
WITH failures AS (
    SELECT *, place - row_number() OVER (ORDER BY place) AS streak
    FROM (SELECT *, lead(processed_at) OVER (ORDER BY place) AS next_at FROM ({_ATTEMPTS})) WHERE failed
)
SELECT first(id ORDER BY place) AS first_id, min(processed_at) AS started_at, max(processed_at) AS ended_at,
       count(*) AS failures, count(DISTINCT file_name) AS file_count, last(next_at ORDER BY place) AS recovered_at
FROM failures GROUP BY streak HAVING count(*) >= 3
"""
