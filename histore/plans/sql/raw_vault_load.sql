-- uses: hub_customer, hub_order, hub_product, lnk_order_customer, lnk_order_lineitem
-- uses: sat_customer_core, sat_customer_contact, sat_order_core, sat_order_lineitem_measures
SELECT
    'hub_customer' AS table_name, h_customer_pk AS hash_key, load_ts, record_source,
    CAST(NULL AS VARCHAR) AS hashdiff
FROM hub_customer
UNION ALL SELECT 'hub_order', h_order_pk, load_ts, record_source, NULL FROM hub_order
UNION ALL SELECT 'hub_product', h_product_pk, load_ts, record_source, NULL FROM hub_product
UNION ALL SELECT 'lnk_order_customer', l_order_customer_pk, load_ts, record_source, NULL FROM lnk_order_customer
UNION ALL SELECT 'lnk_order_lineitem', l_order_lineitem_pk, load_ts, record_source, NULL FROM lnk_order_lineitem
UNION ALL SELECT 'sat_customer_core', h_customer_pk, load_ts, record_source, hashdiff FROM sat_customer_core
UNION ALL SELECT 'sat_customer_contact', h_customer_pk, load_ts, record_source, hashdiff FROM sat_customer_contact
UNION ALL SELECT 'sat_order_core', h_order_pk, load_ts, record_source, hashdiff FROM sat_order_core
UNION ALL SELECT 'sat_order_lineitem_measures', l_order_lineitem_pk, load_ts, record_source, hashdiff
FROM sat_order_lineitem_measures
