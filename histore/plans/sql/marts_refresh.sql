-- uses: fct_sales
SELECT
    sales_key, f.valid_from, f.is_current, order_date_key, customer_key, quantity, net_amount,
    customer_name, business_segment, part_id, max_price, year_month
FROM fct_sales f
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_date ON date_key = order_date_key
