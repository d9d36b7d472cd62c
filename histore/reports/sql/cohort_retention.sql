-- uses: current_sales
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date_key) OVER (PARTITION BY h_customer_pk)) AS cohort
    FROM current_sales
    WHERE order_date_key IS NOT NULL
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    CAST(date_diff('month', cohort, order_date_key) AS INTEGER) AS months_since,
    count(DISTINCT h_customer_pk) AS active_customers,
    cohort_size,
    count(DISTINCT h_customer_pk) / cohort_size AS retention,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
FROM dated JOIN (SELECT cohort, count(DISTINCT h_customer_pk) AS cohort_size FROM dated GROUP BY ALL) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
