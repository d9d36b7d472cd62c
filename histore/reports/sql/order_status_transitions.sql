-- uses: order_status_periods
WITH moves AS (
    SELECT
        h_order_pk, lag(order_status) OVER history AS from_status, order_status AS to_status,
        (epoch_us(effective_from) - epoch_us(lag(effective_from) OVER history)) / 3600e6 AS stay
    FROM order_status_periods
    WINDOW history AS (PARTITION BY h_order_pk ORDER BY effective_from)
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT h_order_pk) AS order_count,
    avg(stay) AS mean_stay_hours, max(stay) AS max_stay_hours
FROM moves
WHERE stay IS NOT NULL
GROUP BY ALL
