-- uses: fct_sales
SELECT
    recorded.market_segment AS market_then, today.market_segment AS market_now,
    count(*) AS line_count, count(DISTINCT f.h_customer_pk) AS customer_count,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
FROM fct_sales f
LEFT JOIN dim_customer recorded USING (customer_key)
LEFT JOIN dim_customer today ON today.h_customer_pk = f.h_customer_pk AND today.is_current
WHERE f.is_current
GROUP BY ALL
