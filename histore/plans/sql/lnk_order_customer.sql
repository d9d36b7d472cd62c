-- uses: stg_orders
SELECT l_order_customer_pk, h_order_pk, h_customer_pk, record_source, min(load_ts) AS load_ts
FROM stg_orders
GROUP BY ALL
