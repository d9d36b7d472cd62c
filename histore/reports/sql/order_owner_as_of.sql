-- uses: audit_requests, sat_order_core, lnk_order_customer, dim_customer
WITH owned AS (
    SELECT DISTINCT ON (request_id) request_id, as_of_ts, order_date, total_price, h_customer_pk
    FROM audit_requests
    JOIN sat_order_core v ON v.h_order_pk = asked_order AND v.load_ts <= as_of_ts
    LEFT JOIN lnk_order_customer l ON l.h_order_pk = asked_order AND l.load_ts <= as_of_ts
    ORDER BY v.load_ts DESC, l.load_ts DESC, h_customer_pk DESC
)
SELECT request_id, order_date, total_price, o.h_customer_pk, customer_key, market_segment
FROM owned o
LEFT JOIN dim_customer c
    ON c.h_customer_pk = o.h_customer_pk AND CAST(as_of_ts AS DATE) BETWEEN valid_from AND valid_to - 1
