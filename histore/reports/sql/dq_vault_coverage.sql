-- uses: hub_order, fct_sales
SELECT 'order_without_version' AS problem, h_order_pk AS hash_key, load_ts AS since_ts
FROM hub_order ANTI JOIN sat_order_core USING (h_order_pk)
UNION ALL
SELECT 'line_without_measures', l_order_lineitem_pk, load_ts
FROM lnk_order_lineitem ANTI JOIN sat_order_lineitem_measures USING (l_order_lineitem_pk)
UNION ALL
SELECT 'line_without_fact', l_order_lineitem_pk, load_ts
FROM lnk_order_lineitem
SEMI JOIN sat_order_lineitem_measures USING (l_order_lineitem_pk)
ANTI JOIN fct_sales ON sales_key = l_order_lineitem_pk
UNION ALL
SELECT 'fact_without_customer', sales_key, valid_from FROM fct_sales WHERE is_current AND customer_key IS NULL
UNION ALL
SELECT 'fact_without_date', sales_key, valid_from FROM fct_sales WHERE is_current AND order_date_key IS NULL
