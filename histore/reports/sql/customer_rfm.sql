-- uses: current_sales
WITH today AS (
    SELECT CAST(max(run_ts) AS DATE) FROM (SELECT run_ts FROM src_orders UNION SELECT run_ts FROM src_lineitem)
),
habits AS (
    SELECT
        h_customer_pk, CAST((FROM today) - max(order_date_key) AS INTEGER) AS recency_days,
        count(DISTINCT h_order_pk) AS order_count, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
    FROM current_sales
    WHERE order_date_key <= (FROM today)
    GROUP BY h_customer_pk
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM habits
