-- uses: stg_orders
SELECT order_id AS bk_order_id, h_order_pk, record_source, min(load_ts) AS load_ts
FROM stg_orders
GROUP BY ALL
