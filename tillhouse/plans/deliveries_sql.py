"""DuckDB reference queries that the tests use to verify the jobs in `deliveries`."""

from tillhouse.tables import SALES_COLUMNS

_COLUMNS = ", ".join(SALES_COLUMNS)
_MISSING_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_TIMESTAMP_PATTERN = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
)
_PARSED = {
    **{
        name: f"CASE WHEN {name} NOT IN {_MISSING_MARKERS} THEN {name} END"
        for name in SALES_COLUMNS
    },
    "transaction_date": """CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') AND transaction_date > '0001'
        THEN try_strptime(transaction_date, '%Y%m%d')::DATE END""",
    "price": f"CASE WHEN regexp_full_match(price, {_NUMBER_PATTERN}) THEN try_cast(trim(price) AS DECIMAL(10, 2)) END",
    "quantity": f"""CASE WHEN regexp_full_match(quantity, {_NUMBER_PATTERN})
        THEN try_cast(trunc(try_cast(trim(quantity) AS DECIMAL(38, 18))) AS INT) END""",
    "load_timestamp": f"""CASE WHEN regexp_full_match(load_timestamp, {_TIMESTAMP_PATTERN}) AND load_timestamp > '0001'
        THEN try_cast(load_timestamp AS TIMESTAMP) END""",
}
_FIRST_BAD_CELL = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in SALES_COLUMNS
)

CLASSIFIED_LINES = f"""
SELECT *, CASE WHEN line_id < max(line_id) OVER (PARTITION BY file_name, transaction_id)
               THEN 'duplicated transaction_id'
               ELSE 'empty or wrong data in "' || CASE {_FIRST_BAD_CELL} END || '" column' END AS rejection_reason
FROM (SELECT line_id, file_name, {", ".join(f"{value} AS {name}" for name, value in _PARSED.items())} FROM raw_sales)
"""

VALID_LINES = f"SELECT * EXCLUDE (rejection_reason) FROM ({CLASSIFIED_LINES}) WHERE rejection_reason IS NULL"

REJECTED_LINES = f"""
SELECT raw_sales.*, rejection_reason
FROM raw_sales JOIN ({CLASSIFIED_LINES}) USING (line_id) WHERE rejection_reason IS NOT NULL
"""

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT file_name, unnest({SALES_COLUMNS}) AS column_name, unnest([{_COLUMNS}]) AS cell FROM raw_sales
), kept AS (
    SELECT file_name, column_name, CASE WHEN cell NOT IN {_MISSING_MARKERS} THEN cell END AS cell,
           CASE WHEN column_name IN ('transaction_id', 'customer_id', 'product_id') THEN 50
                WHEN column_name IN ('first_name', 'city', 'email', 'product_category') THEN 100
                ELSE 255 END AS width
    FROM cells
)
SELECT file_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count, min(length(cell))::INT AS min_length,
       max(length(cell))::INT AS max_length, count(*) FILTER (length(cell) > width) AS too_long_count
FROM kept GROUP BY file_name, column_name
"""

HEAVY_KEYS = """
WITH cells AS (
    SELECT unnest(['product_id', 'customer_id', 'city']) AS column_name,
           unnest([product_id, customer_id, city]) AS key_value
    FROM raw_sales
)
SELECT column_name, key_value, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS cell_count,
       count(*) AS approx_count
FROM cells WHERE key_value <> '' GROUP BY column_name, key_value QUALIFY 100 * approx_count >= cell_count
"""

RESENT_TRANSACTIONS = f"""
WITH copies AS (
    SELECT transaction_id, file_name, transaction_date AS day, quantity, price::DECIMAL(38, 2) * quantity AS amount
    FROM ({VALID_LINES})
    UNION ALL SELECT transaction_id, NULL, sale_date, quantity, amount FROM fact_sales
)
SELECT transaction_id, count(file_name) AS deliveries, min(file_name) AS first_file, max(file_name) AS last_file,
       bool_or(file_name IS NULL) AS in_warehouse, count(DISTINCT (day, quantity, amount)) > 1 AS conflicting
FROM copies GROUP BY transaction_id HAVING count(*) > 1 AND deliveries > 0
"""

_SALES_FILES = "SELECT * FROM inbox_files WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv')"

HEADER_LAYOUTS = rf"""
WITH texts AS (
    SELECT modified_at, regexp_replace(try(decode(file_bytes)), '^\x{{FEFF}}', '') AS text FROM ({_SALES_FILES})
), headers AS (
    SELECT modified_at, list_filter(regexp_split_to_array(text, '\r?\n'), lambda line: line <> '')[1] AS line
    FROM texts
), layouts AS (
    SELECT translate(lower(replace(line, '"', '')), ' -', '__') AS layout, count(*) AS file_count,
           min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM headers WHERE line IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, list_filter({SALES_COLUMNS}, lambda name: name NOT IN split(layout, ',')) AS missing,
           list_filter(list_distinct(split(layout, ',')), lambda name: name NOT IN {SALES_COLUMNS}) AS extra
    FROM layouts
)
SELECT layout, file_count, first_seen, last_seen,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       len(missing) + len(extra) = 0 AS conforms
FROM compared
"""

PENDING_FILES = f"""
WITH planned AS (
    SELECT file_name, modified_at, count(id) AS attempts,
           CASE WHEN bool_or(status = 'success') THEN 'archive' WHEN bool_or(status = 'failed') THEN 'retry'
                ELSE 'load' END AS action
    FROM ({_SALES_FILES}) LEFT JOIN etl_stats USING (file_name) GROUP BY file_name, modified_at
)
SELECT file_name, attempts, action,
       CASE WHEN action <> 'archive'
            THEN row_number() OVER (PARTITION BY action = 'archive' ORDER BY modified_at, file_name) END
           AS queue_position
FROM planned
"""

DEAD_LETTER_SUMMARY = """
WITH letters AS (
    SELECT CASE WHEN regexp_matches(load_timestamp, '^[0-9]{4}-[0-9]{2}') THEN load_timestamp[:7]
                ELSE 'unknown' END AS load_month,
           coalesce(rejection_reason, 'unknown') AS rejection_reason,
           CASE WHEN transaction_id NOT IN ('', 'nan') THEN transaction_id END AS id
    FROM failed_sales
)
SELECT load_month, rejection_reason, count(*) AS row_count, count(DISTINCT id) AS transaction_count,
       count(DISTINCT id) FILTER (id NOT IN (SELECT transaction_id FROM fact_sales)) AS still_missing,
       count(*) / sum(count(*)) OVER (PARTITION BY load_month) AS share_of_month
FROM letters GROUP BY load_month, rejection_reason
"""

REPRICED_DEAD_LETTERS = rf"""
WITH parsed AS (
    SELECT transaction_id, raw_id, customer_id, product_id, try_cast(transaction_date AS DATE) AS transaction_date,
           try_cast(split_part(quantity, '.', 1) AS INT) AS quantity
    FROM failed_sales
    WHERE rejection_reason = 'empty or wrong data in "price" column'
      AND {" AND ".join(f"{name} NOT IN ('', 'nan', 'NaT')" for name in SALES_COLUMNS if name != "price")}
      AND regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND regexp_full_match(quantity, '[0-9]+(\.[0-9]*)?')
), candidates AS (
    SELECT * FROM parsed WHERE transaction_date IS NOT NULL AND quantity BETWEEN 1 AND 1000
    QUALIFY raw_id = max(raw_id) OVER (PARTITION BY transaction_id)
), priced AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM fact_sales) AS loaded,
           (SELECT arg_max(price, product_sk) FROM dim_product version
            WHERE version.product_id = candidates.product_id AND start_date <= transaction_date
              AND (end_date IS NULL OR end_date > transaction_date)) AS listed
    FROM candidates
)
SELECT * EXCLUDE (loaded, listed),
       CASE WHEN loaded THEN 'already_loaded' WHEN listed IS NULL THEN 'no_price' ELSE 'recovered' END AS outcome,
       CASE WHEN NOT loaded THEN listed END AS price,
       CASE WHEN NOT loaded THEN listed::DECIMAL(38, 2) * quantity END AS amount
FROM priced
"""
