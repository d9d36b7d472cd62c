-- uses: order_status_intervals
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY h_order_pk ORDER BY load_ts)
            - row_number() OVER (PARTITION BY h_order_pk, order_status ORDER BY load_ts) AS stretch
    FROM order_status_intervals
)
SELECT
    h_order_pk, order_status, min(effective_from) AS effective_from,
    strftime(max(effective_to), '%Y-%m-%d %H:%M:%S') AS effective_to, count(*) AS versions
FROM numbered
GROUP BY h_order_pk, order_status, stretch
