-- uses: sales_versions
WITH runs AS (
    SELECT run_ts FROM src_orders UNION SELECT run_ts FROM src_lineitem
),
seen AS (
    SELECT *, unnest((SELECT list(run_ts) FROM runs)) AS run_ts
    FROM sales_versions
    WHERE order_date_key IS NOT NULL
),
reported AS (
    SELECT
        run_ts, strftime(order_date_key, '%Y-%m') AS year_month,
        count(*) FILTER (valid_from <= run_ts AND run_ts < valid_to) AS line_count,
        CAST(coalesce(sum(net_amount) FILTER (valid_from <= run_ts AND run_ts < valid_to), 0) AS DECIMAL(36, 4))
            AS net_amount
    FROM seen
    GROUP BY ALL
)
SELECT
    *,
    CAST(net_amount - lag(net_amount, 1, 0) OVER (PARTITION BY year_month ORDER BY run_ts) AS DECIMAL(36, 4))
        AS net_change
FROM reported
