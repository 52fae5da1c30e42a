"""DuckDB common table expressions and SQL fragments shared by the reference queries."""

# transaction_feed with date strings parsed to timestamps and amounts cleaned.
CLEAN_FEED = r"""
dated AS (
    SELECT *, try_cast(left(date, 4) AS INTEGER) AS written_year,
        CASE WHEN written_year > 0 AND regexp_full_match(date,
            '\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?)( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
        THEN try_strptime(
            printf('%04d', written_year - if(written_year > 2500, 543, 0))
                || replace(substr(date, 5), '/', '-'),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        END AS transaction_date
    FROM transaction_feed
),
clean_feed AS (
    SELECT row_id, file_id, customer_id, product_id, if(quantity < 0, 0, quantity) AS quantity,
        if(price > 0, price, 0)::DECIMAL(18, 2) AS price, transaction_date
    FROM dated
)"""

# Date dimension columns other than date_id, derived from a date column named d.
DATE_FIELDS = "d::TIMESTAMP AS date, day(d) AS day, month(d) AS month, year(d) AS year"

IS_EMAIL = r"regexp_matches(email, '^[^@]+@[^@]+\.[^@]+')"

ACCEPTED_CUSTOMERS = f"""
first_rows AS (
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, customer_id ORDER BY row_id) = 1
),
accepted_customers AS (
    SELECT * FROM first_rows
    WHERE file_id NOT IN (SELECT file_id FROM first_rows WHERE NOT {IS_EMAIL})
        AND file_id NOT IN (
            SELECT file_id FROM customer_feed
            WHERE customer_id IS NOT NULL AND '' IN (coalesce(name, ''), coalesce(email, '')))
)"""

FILLED_PRODUCT_DETAILS = """
    coalesce(nullif(product_name, ''), 'Unknown Product') AS product_name,
    coalesce(nullif(category, ''), 'Unknown Category') AS category"""

ACCEPTED_PRODUCTS = f"""
accepted_products AS (
    SELECT file_id, arrived_at, product_id, {FILLED_PRODUCT_DETAILS}
    FROM product_feed
    WHERE product_id IS NOT NULL AND file_id IN (
        SELECT file_id FROM product_feed
        GROUP BY file_id HAVING count(product_id) = count(DISTINCT product_id))
)"""

CURRENT_CUSTOMERS = """
current_customers AS (
    SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, file_id DESC) = 1
)"""

CURRENT_PRODUCTS = """
current_products AS (
    SELECT * FROM dim_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_id DESC) = 1
)"""

RANKED_CUSTOMERS = """
ranked AS (
    SELECT customer_id, sum(quantity * price) AS total_revenue, max(transaction_date) AS latest,
        percent_rank() OVER (ORDER BY sum(quantity * price) DESC NULLS LAST) AS rank_percentile
    FROM fact_transactions GROUP BY customer_id
)"""

FEATURES = """
features AS (
    SELECT customer_id, DATE '2025-01-01' - max(transaction_date)::DATE AS recency,
        count(DISTINCT transaction_date::DATE) AS frequency, sum(quantity * price) AS monetary
    FROM fact_transactions GROUP BY customer_id
)"""

# Assign each row of `features` to the nearest centroid of the agreed RFM model. Squared distances
# are compared as exact decimals, scaled by 5000^2, omitting the term common to all centroids.
AGREED_SEGMENTS = """
segments AS (
    SELECT *, coalesce(recency, 200) AS r, frequency AS f, coalesce(monetary, 2000) AS m,
        [[400, 2, 150], [20, 2, 200], [30, 15, 3000], [5, 40, 9000]] AS centres,
        [625 * c[1] * (c[1] - 2 * r) + 250000 * c[2] * (c[2] - 2 * f) + 4 * c[3] * (c[3] - 2 * m)
            FOR c IN centres] AS scores,
        list_position(scores, list_min(scores))::BIGINT AS rfm_cluster,
        centres[rfm_cluster] AS own,
        sqrt(((r - own[1]) / 200) ** 2 + ((f - own[2]) / 10) ** 2 + ((m - own[3]) / 2500) ** 2)
            AS distance
    FROM features
)"""

PRODUCT_SALES = """
product_sales AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
        coalesce(sum(price), 0) AS total_revenue
    FROM fact_transactions WHERE product_id IS NOT NULL GROUP BY product_id
)"""

INACTIVITY = """
inactivity AS (
    SELECT *, floor(datediff('microsecond', transaction_date, '2025-01-01 01:00:00') / 86400e6)
        ::BIGINT AS days_ago
    FROM (
        SELECT customer_id, max(transaction_date) AS transaction_date
        FROM fact_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
)"""

# Find files in the `sales` table whose contents duplicate an earlier file.
REPLAYS = """
files AS (
    SELECT file_id, min(arrived_at) AS arrived_at, count(*) AS row_count,
        sum(quantity * price) AS total_revenue,
        list_sort(list((customer_id, product_id, quantity, price, transaction_date)::TEXT)) AS lines
    FROM sales GROUP BY file_id
),
replays AS (
    SELECT file_id, first_value(file_id) OVER (PARTITION BY lines ORDER BY arrived_at, file_id)
        AS original_file_id, row_count, total_revenue
    FROM files QUALIFY file_id != original_file_id
)"""
