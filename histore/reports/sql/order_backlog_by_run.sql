-- uses: sat_order_core
WITH states AS (
    SELECT DISTINCT ON (run_ts, h_order_pk) *
    FROM (SELECT DISTINCT run_ts FROM src_orders) JOIN sat_order_core ON load_ts <= run_ts
    ORDER BY load_ts DESC
)
SELECT
    run_ts, order_status, count(*) AS order_count,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(22, 2)) AS total_price, min(order_date) AS oldest_order_date
FROM states
GROUP BY ALL
