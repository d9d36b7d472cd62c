-- uses: sales_versions, dim_customer, all_runs
SELECT
    sales_key, s.h_customer_pk, h_product_pk, order_date_key, customer_key, product_key,
    extended_price, quantity, discount, net_amount,
    s.valid_from, strftime(s.valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to, s.is_current,
    (SELECT max(run_ts) FROM all_runs) AS load_ts
FROM sales_versions s
ASOF LEFT JOIN dim_customer c ON s.h_customer_pk = c.h_customer_pk AND CAST(s.valid_from AS DATE) >= c.valid_from
