-- uses: fact_after_each_run
SELECT
    sales_key, h_customer_pk, h_product_pk, order_date_key, customer_key, product_key,
    extended_price, quantity, discount, net_amount,
    valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to, is_current, load_ts
FROM fact_after_each_run
WHERE run_ts = (SELECT max(run_ts) FROM all_runs)
