-- uses: sales_versions
SELECT * FROM sales_versions WHERE is_current
