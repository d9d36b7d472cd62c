-- uses: lnk_order_customer, lnk_order_lineitem
SELECT
    l_order_customer_pk, l_order_lineitem_pk, h_customer_pk, h_order_pk, h_product_pk,
    greatest(owner.load_ts, line.load_ts) AS load_ts
FROM lnk_order_customer owner JOIN lnk_order_lineitem line USING (h_order_pk)
WHERE h_order_pk <> sha256('')
