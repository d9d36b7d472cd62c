-- uses: stg_customer, stg_orders
SELECT DISTINCT ON (customer_id)
    customer_id AS bk_customer_id, sha256(concat(customer_id, '')) AS h_customer_pk, record_source, load_ts
FROM (
    SELECT customer_id, record_source, load_ts, 1 AS precedence FROM stg_customer
    UNION ALL SELECT customer_id, record_source, load_ts, 2 FROM stg_orders
    UNION ALL SELECT c_custkey, 'FEED:CONTACT', sent_at, 3 FROM contact_feed
)
ORDER BY load_ts, precedence
