-- uses: order_status_intervals, dim_customer, sales_versions
WITH intervals (table_name, hash_key, starts, ends) AS (
    SELECT 'eff_sat_order_status', h_order_pk, effective_from, effective_to FROM order_status_intervals
    UNION ALL SELECT 'dim_customer', h_customer_pk, valid_from, valid_to FROM dim_customer
    UNION ALL SELECT 'fct_sales', sales_key, valid_from, valid_to FROM sales_versions
),
compared AS (
    SELECT
        *,
        lead(starts) OVER (PARTITION BY table_name, hash_key ORDER BY starts) AS next_starts,
        count(*) OVER (PARTITION BY table_name, hash_key) AS siblings,
        count(*) FILTER (year(ends) = 9999) OVER (PARTITION BY table_name, hash_key) AS open_siblings
    FROM intervals
)
SELECT
    table_name,
    count(hash_key) AS versions,
    count(DISTINCT hash_key) AS key_count,
    count(DISTINCT hash_key) FILTER (siblings > 1) AS changed_keys,
    coalesce(max(siblings), 0) AS max_versions,
    count(*) FILTER (ends < next_starts) AS gap_count,
    count(*) FILTER (ends > next_starts) AS overlap_count,
    count(*) FILTER (ends <= starts) AS empty_intervals,
    count(DISTINCT hash_key) FILTER (open_siblings <> 1) AS bad_open_keys
FROM (SELECT unnest(['eff_sat_order_status', 'dim_customer', 'fct_sales']) AS table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
