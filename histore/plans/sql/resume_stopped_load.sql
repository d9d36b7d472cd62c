-- uses: scheduled_daily_loads, dim_customer, fct_sales_merge
SELECT
    table_name, coalesce(rows_total, 0) AS rows_total,
    CASE
        WHEN table_name = 'dim_customer' THEN (SELECT count(*) FROM dim_customer WHERE load_ts = s.run_ts)
        WHEN table_name = 'fct_sales' THEN (SELECT count(*) FROM fct_sales_merge WHERE load_ts = s.run_ts)
        WHEN layer <> 'mart' THEN coalesce(rows_added, 0)
    END AS rows_of_run,
    CASE table_name
        WHEN 'eff_sat_order_status' THEN (SELECT count(*) FROM order_status_intervals WHERE year(effective_to) = 9999)
        WHEN 'dim_customer' THEN (SELECT count(*) FROM dim_customer WHERE year(valid_to) = 9999)
        WHEN 'fct_sales' THEN (SELECT count(*) FROM fct_sales_merge WHERE valid_to LIKE '9999-%')
    END AS open_rows
FROM warehouse_tables
LEFT JOIN (FROM scheduled_daily_loads WHERE run_ts = (SELECT max(run_ts) FROM all_runs)) s USING (layer, table_name)
