-- uses: fact_after_each_run
SELECT
    run_ts, sales_key, valid_from,
    CASE WHEN valid_from = run_ts THEN 'insert' WHEN NOT is_current THEN 'close' ELSE 'refresh' END AS action,
    is_current, customer_key,
    lag(customer_key) OVER (PARTITION BY sales_key, valid_from ORDER BY run_ts) AS previous_customer_key,
    net_amount
FROM fact_after_each_run
QUALIFY load_ts = run_ts
