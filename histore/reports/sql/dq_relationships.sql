-- uses: hub_customer, hub_order, hub_product, lnk_order_customer, lnk_order_lineitem
WITH ends (link_name, hub_name, hash_key, link_ts) AS (
    SELECT 'lnk_order_customer', 'hub_order', h_order_pk, load_ts FROM lnk_order_customer
    UNION ALL SELECT 'lnk_order_customer', 'hub_customer', h_customer_pk, load_ts FROM lnk_order_customer
    UNION ALL SELECT 'lnk_order_lineitem', 'hub_order', h_order_pk, load_ts FROM lnk_order_lineitem
    UNION ALL SELECT 'lnk_order_lineitem', 'hub_product', h_product_pk, load_ts FROM lnk_order_lineitem
),
hubs (hub_name, hash_key, hub_load_ts) AS (
    SELECT 'hub_customer', h_customer_pk, load_ts FROM hub_customer
    UNION ALL SELECT 'hub_order', h_order_pk, load_ts FROM hub_order
    UNION ALL SELECT 'hub_product', h_product_pk, load_ts FROM hub_product
)
SELECT
    link_name, hub_name, hash_key, if(hub_load_ts IS NULL, 'missing', 'late') AS problem,
    count(*) AS link_rows, min(link_ts) AS first_link_ts, hub_load_ts
FROM ends LEFT JOIN hubs USING (hub_name, hash_key)
WHERE hub_load_ts IS NULL OR link_ts < hub_load_ts
GROUP BY ALL
