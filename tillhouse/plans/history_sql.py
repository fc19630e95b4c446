"""DuckDB SQL reference implementations of the jobs in `history`, used by the tests to verify their output.

A merge may assign any unused surrogate key to a new version, so new versions have a null key here.
"""

USABLE_ROWS = (
    "SELECT * FROM stg_raw_sales WHERE COLUMNS(*) IS NOT NULL AND price >= 0.01"
)
_NEWEST_FIRST = "ORDER BY transaction_date DESC, load_timestamp DESC, raw_id DESC"

# SCD Type 2 merge of the `batch` relation into a dimension. The two `watched` attributes are compared
# against every staged row for the key, and the `other` attribute against the latest row only.
_MERGE = f"""
WITH staged AS (
    SELECT *, product_name AS name, product_category AS category,
           (min(transaction_date) OVER ())::TIMESTAMP AS batch_start
    FROM batch
), latest AS (
    SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY {{of}}_id {_NEWEST_FIRST}) = 1
), judged AS (
    SELECT version.*, batch_start, (is_current AND (version.{{other}} <> latest.{{other}} OR EXISTS (
        SELECT 1 FROM staged WHERE staged.{{of}}_id = version.{{of}}_id
        AND (staged.{{watched[0]}} <> version.{{watched[0]}} OR staged.{{watched[1]}} <> version.{{watched[1]}})
    ))) IS TRUE AS closes
    FROM {{stored}} version LEFT JOIN latest USING ({{of}}_id)
), merged AS (
    SELECT {{of}}_id, {{of}}_sk, {{attributes}}, start_date, if(closes, batch_start, end_date) AS end_date,
           is_current AND NOT closes AS is_current, if(closes, 'closed', 'kept') AS action
    FROM judged
    UNION ALL
    SELECT {{of}}_id, NULL, {{attributes}}, batch_start, NULL, true, 'inserted' FROM latest
    WHERE {{of}}_id NOT IN (SELECT {{of}}_id FROM judged WHERE is_current AND NOT closes)
)
SELECT *, row_number() OVER (PARTITION BY {{of}}_id ORDER BY {{of}}_sk NULLS LAST) AS version_no FROM merged
"""
_CUSTOMER = {
    "of": "customer",
    "attributes": "first_name, city, email",
    "watched": ("city", "email"),
}
_PRODUCT = {
    "of": "product",
    "attributes": "name, price, category",
    "watched": ("price", "name"),
}
CUSTOMERS_AFTER_BATCH = _MERGE.format(
    stored="dim_customer", other="first_name", **_CUSTOMER
)
PRODUCTS_AFTER_BATCH = _MERGE.format(stored="dim_product", other="category", **_PRODUCT)

MERGED_CUSTOMERS = (
    f"WITH batch AS ({USABLE_ROWS}) SELECT * FROM ({CUSTOMERS_AFTER_BATCH})"
)
MERGED_PRODUCTS = (
    f"WITH batch AS ({USABLE_ROWS}) SELECT * FROM ({PRODUCTS_AFTER_BATCH})"
)

CUSTOMERS_WITH_NAMES_OVERWRITTEN = f"""
WITH batch AS ({USABLE_ROWS}), names AS (
    SELECT customer_id, first(first_name {_NEWEST_FIRST}) AS new_name FROM batch GROUP BY customer_id
), corrected AS (
    SELECT dim_customer.* REPLACE (coalesce(new_name, first_name) AS first_name)
    FROM dim_customer LEFT JOIN names USING (customer_id)
)
SELECT now.customer_id, version_no, now.first_name, now.city, now.email, now.start_date, now.end_date,
       now.is_current, (now.first_name <> old.first_name) IS TRUE AS renamed
FROM ({_MERGE.format(stored="corrected", other="first_name", **_CUSTOMER)}) now
LEFT JOIN dim_customer old USING (customer_sk)
"""

CUSTOMER_MERGE_PREVIEW = f"""
WITH batch AS ({USABLE_ROWS}), latest AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS staged_rows FROM batch
    QUALIFY row_number() OVER (PARTITION BY customer_id {_NEWEST_FIRST}) = 1
), held AS (
    SELECT * FROM dim_customer WHERE is_current
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
)
SELECT customer_id, staged_rows, raw_id AS latest_raw_id, customer_sk AS current_sk,
       CASE WHEN customer_sk IS NULL THEN 'new'
            WHEN lower(strip_accents(latest.city)) <> lower(strip_accents(held.city))
              OR lower(strip_accents(latest.email)) <> lower(strip_accents(held.email)) THEN 'changed'
            WHEN latest.city <> held.city OR latest.email <> held.email THEN 'respelled'
            WHEN EXISTS (SELECT 1 FROM batch WHERE batch.customer_id = held.customer_id
                         AND (batch.city <> held.city OR batch.email <> held.email)) THEN 'reverted'
            WHEN latest.first_name <> held.first_name THEN 'renamed'
            ELSE 'unchanged' END AS verdict
FROM latest LEFT JOIN held USING (customer_id)
"""

PRODUCT_HISTORY_BY_EXPORT_DAY = f"""
WITH staged AS (
    SELECT *, load_timestamp::DATE AS batch_day,
           (min(transaction_date) OVER (PARTITION BY load_timestamp::DATE))::TIMESTAMP AS start_date
    FROM ({USABLE_ROWS})
), batches AS (
    SELECT product_id, batch_day, start_date, list(DISTINCT [product_name, price::VARCHAR]) AS seen,
           first(product_name {_NEWEST_FIRST}) AS name, first(price {_NEWEST_FIRST}) AS price,
           first(product_category {_NEWEST_FIRST}) AS category
    FROM staged GROUP BY ALL
), openings AS (
    SELECT * FROM batches WINDOW chain AS (PARTITION BY product_id ORDER BY batch_day)
    QUALIFY category IS DISTINCT FROM lag(category) OVER chain OR seen <> [lag([name, price::VARCHAR]) OVER chain]
)
SELECT product_id, row_number() OVER chain AS version_no, batch_day, name, price, category, start_date,
       lead(start_date) OVER chain AS end_date, end_date IS NULL AS is_current
FROM openings WINDOW chain AS (PARTITION BY product_id ORDER BY batch_day)
"""

CUSTOMER_HISTORY_BY_SALE_DATE = f"""
WITH used AS (
    SELECT * FROM stg_raw_sales WHERE COLUMNS(*) IS NOT NULL
), days AS (
    SELECT customer_id, transaction_date::TIMESTAMP AS start_date, first_name, city, email FROM used
    QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_date {_NEWEST_FIRST}) = 1
), openings AS (
    SELECT * FROM days QUALIFY [first_name, city, email]
        IS DISTINCT FROM lag([first_name, city, email]) OVER (PARTITION BY customer_id ORDER BY start_date)
), versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date FROM openings
)
SELECT *, end_date IS NULL AS is_current,
       (SELECT count(*) FROM used WHERE used.customer_id = versions.customer_id AND transaction_date >= start_date
        AND (end_date IS NULL OR transaction_date < end_date)) AS row_count
FROM versions
"""

CATALOG_AT_MONTH_ENDS = """
WITH days AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
)
SELECT snapshot_date, product_id, product_sk, name, price, category, count(*) OVER product AS valid_versions
FROM days JOIN dim_product ON start_date <= snapshot_date AND (end_date IS NULL OR end_date > snapshot_date)
WINDOW product AS (PARTITION BY snapshot_date, product_id) QUALIFY product_sk = max(product_sk) OVER product
"""

COMPACTED_CUSTOMERS = """
WITH flagged AS (
    SELECT *, ([first_name, city, email] = lag([first_name, city, email]) OVER chain
               AND start_date = lag(end_date) OVER chain) IS NOT TRUE AS opens
    FROM dim_customer WINDOW chain AS (PARTITION BY customer_id ORDER BY customer_sk)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS run FROM flagged
), sold AS (
    SELECT customer_sk, count(*) AS sales, sum(amount) AS amount FROM fact_sales GROUP BY customer_sk
)
SELECT min(customer_sk) AS customer_sk, customer_id, first_name, city, email,
       first(start_date ORDER BY customer_sk) AS start_date, last(end_date ORDER BY customer_sk) AS end_date,
       last(is_current ORDER BY customer_sk) AS is_current, count(*) AS versions_merged,
       coalesce(sum(sales), 0)::BIGINT AS sale_count, coalesce(sum(amount), 0) AS revenue
FROM runs LEFT JOIN sold USING (customer_sk) GROUP BY customer_id, run, first_name, city, email
"""

REPAIRED_PRODUCTS = """
WITH ended AS (
    SELECT product_sk, product_id, price, start_date,
           (SELECT min(start_date) FROM dim_product later
            WHERE later.product_id = this.product_id AND later.product_sk > this.product_sk) AS end_date
    FROM dim_product this
), survivors AS (
    SELECT *, end_date IS NULL AS is_current FROM ended WHERE end_date IS NULL OR end_date > start_date
), reach AS (
    SELECT *, start_date = min(start_date) OVER (PARTITION BY product_id) AS is_first FROM survivors
), bound AS (
    SELECT reach.product_sk, old.product_sk AS old_sk
    FROM fact_sales JOIN dim_product old USING (product_sk)
    JOIN reach ON reach.product_id = old.product_id AND (is_first OR reach.start_date <= sale_date)
        AND (reach.end_date IS NULL OR reach.end_date > sale_date)
)
SELECT survivors.*, count(old_sk) AS sale_count, count(*) FILTER (old_sk <> product_sk) AS sales_moved
FROM survivors LEFT JOIN bound USING (product_sk) GROUP BY ALL
"""
