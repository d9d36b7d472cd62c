-- uses: stg_customer, stg_orders, stg_lineitem
WITH sightings (table_name, hash_key, load_ts) AS (
    SELECT 'hub_customer', h_customer_pk, load_ts FROM stg_customer
    UNION ALL SELECT 'hub_order', h_order_pk, load_ts FROM stg_orders
    UNION ALL SELECT 'lnk_order_lineitem', l_order_lineitem_pk, load_ts FROM stg_lineitem
)
SELECT table_name, hash_key, min(load_ts) AS first_seen_ts, max(load_ts) AS last_seen_ts
FROM sightings
GROUP BY table_name, hash_key
QUALIFY last_seen_ts < max(last_seen_ts) OVER (PARTITION BY table_name)
