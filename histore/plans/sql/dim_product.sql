-- uses: sat_order_lineitem_measures, lnk_order_lineitem, hub_product
SELECT
    bk_part_id AS part_id, h_product_pk,
    min(extended_price) AS min_price, max(extended_price) AS max_price, avg(extended_price) AS avg_price,
    sha256(h_product_pk) AS product_key
FROM (SELECT DISTINCT ON (l_order_lineitem_pk) * FROM sat_order_lineitem_measures ORDER BY load_ts DESC)
JOIN lnk_order_lineitem USING (l_order_lineitem_pk)
JOIN hub_product USING (h_product_pk)
GROUP BY ALL
