-- uses: pit_customer, pit_order, pit_order_customer
SELECT
    'bv_customer_master_sat' AS table_name, h_customer_pk AS hash_key, effective_from AS moment,
    hashdiff AS detail, hub_load_ts AS related_ts
FROM bv_customer_master_sat
UNION ALL
SELECT
    'eff_sat_order_status', h_order_pk, effective_from,
    coalesce(order_status, ''), nullif(effective_to, TIMESTAMP '9999-12-31')
FROM order_status_intervals
UNION ALL SELECT 'pit_customer', hk_customer, as_of_ts, '', contact_load_ts FROM pit_customer
UNION ALL SELECT 'pit_order', h_order_pk, as_of_ts, '', eff_load_ts FROM pit_order
UNION ALL SELECT 'pit_order_customer', h_order_pk, as_of_ts, h_customer_pk, link_load_ts FROM pit_order_customer
