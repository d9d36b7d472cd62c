SELECT 'raw_vault' AS layer, unnest([
    'hub_customer', 'hub_order', 'hub_product', 'lnk_order_customer', 'lnk_order_lineitem',
    'sat_customer_core', 'sat_customer_contact', 'sat_order_core', 'sat_order_lineitem_measures'
]) AS table_name
UNION ALL SELECT 'business_vault', unnest([
    'bv_customer_master_sat', 'eff_sat_order_status', 'pit_customer', 'pit_order', 'pit_order_customer'
])
UNION ALL SELECT 'mart', unnest(['dim_customer', 'dim_product', 'dim_date', 'fct_sales'])
