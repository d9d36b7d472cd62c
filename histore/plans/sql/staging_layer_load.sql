-- uses: stg_customer, stg_orders, stg_lineitem
WITH staged (view_name, load_ts, hash_key, state, hashdiff) AS (
    SELECT 'stg_customer', load_ts, h_customer_pk, hd_customer_core || hd_customer_contact, hd_customer_contact
    FROM stg_customer
    UNION ALL SELECT 'stg_orders', load_ts, h_order_pk, hashdiff, hashdiff FROM stg_orders
    UNION ALL SELECT 'stg_lineitem', load_ts, l_order_lineitem_pk, hashdiff, hashdiff FROM stg_lineitem
)
SELECT
    view_name, load_ts, count(*) AS row_count, count(DISTINCT hash_key) AS key_count,
    count(DISTINCT hash_key || state) AS state_count, max(hashdiff) AS greatest_hashdiff
FROM staged
GROUP BY ALL
