-- uses: hub_product
SELECT hub_product.*
FROM stg_lineitem JOIN hub_product USING (h_product_pk, load_ts)
