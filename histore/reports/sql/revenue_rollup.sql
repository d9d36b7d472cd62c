-- uses: fct_sales
SELECT
    CAST(3 - grouping(year) - grouping(year_month) - grouping(business_segment) AS INTEGER) AS depth,
    year, year_month, business_segment,
    count(*) AS line_count, count(DISTINCT f.h_customer_pk) AS customer_count,
    CAST(coalesce(sum(quantity), 0) AS DECIMAL(22, 2)) AS quantity,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
FROM fct_sales f
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_date ON date_key = order_date_key
WHERE f.is_current
GROUP BY ROLLUP (year, year_month, business_segment)
HAVING count(*) > 0
