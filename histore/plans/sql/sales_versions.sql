-- uses: sat_order_core, lnk_order_customer, dim_product, dim_date
-- The sales fact without customer keys, and with each line's order and product named.
SELECT
    m.l_order_lineitem_pk AS sales_key, l.h_order_pk, l.h_product_pk, p.product_key, p.part_id,
    (
        SELECT first(c.h_customer_pk ORDER BY c.load_ts DESC, c.h_customer_pk DESC)
        FROM lnk_order_customer c
        WHERE c.h_order_pk = l.h_order_pk AND c.load_ts <= m.load_ts
    ) AS h_customer_pk,
    d.date_key AS order_date_key,
    m.extended_price, m.quantity, m.discount,
    CAST(CAST(m.extended_price AS DECIMAL(20, 2)) * (1 - m.discount) AS DECIMAL(26, 4)) AS net_amount,
    m.load_ts AS valid_from,
    lead(m.load_ts, 1, TIMESTAMP '9999-12-31') OVER history AS valid_to,
    lead(m.load_ts) OVER history IS NULL AS is_current
FROM sat_order_lineitem_measures m
JOIN lnk_order_lineitem l USING (l_order_lineitem_pk)
ASOF JOIN sat_order_core o ON l.h_order_pk = o.h_order_pk AND m.load_ts >= o.load_ts
LEFT JOIN dim_date d ON d.date_key = o.order_date
LEFT JOIN dim_product p USING (h_product_pk)
WINDOW history AS (PARTITION BY m.l_order_lineitem_pk ORDER BY m.load_ts)
