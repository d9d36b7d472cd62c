-- uses: lnk_order_lineitem
SELECT * FROM lnk_order_lineitem
