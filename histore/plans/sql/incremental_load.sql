-- uses: fct_sales_merge, dim_customer
SELECT
    sales_key, f.valid_from, order_date_key, customer_key, quantity, net_amount,
    customer_name, business_segment, part_id, max_price, year_month
FROM fct_sales_merge f
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_date ON date_key = order_date_key
WHERE f.is_current
