-- uses: stg_lineitem
SELECT l_order_lineitem_pk, h_order_pk, h_product_pk, record_source, min(load_ts) AS load_ts
FROM stg_lineitem
GROUP BY ALL
