-- uses: stg_customer
SELECT customer_id AS bk_customer_id, h_customer_pk, record_source, min(load_ts) AS load_ts
FROM stg_customer
GROUP BY ALL
