-- uses: fct_sales, fct_sales_merge
SELECT
    sales_key, valid_from, merged.is_current, merged.net_amount,
    merged.customer_key AS merged_key, rebuilt.customer_key AS rebuilt_key
FROM fct_sales_merge merged JOIN fct_sales rebuilt USING (sales_key, valid_from)
WHERE merged.customer_key IS DISTINCT FROM rebuilt.customer_key
