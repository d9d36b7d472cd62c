-- uses: sat_order_core, lnk_order_customer
SELECT
    v.h_order_pk, v.record_source, v.order_status, v.load_ts AS effective_from, v.load_ts,
    coalesce(min(later.load_ts), TIMESTAMP '9999-12-31') AS effective_to
FROM sat_order_core v
SEMI JOIN lnk_order_customer USING (h_order_pk, record_source)
LEFT JOIN sat_order_core later ON later.h_order_pk = v.h_order_pk AND later.load_ts > v.load_ts
GROUP BY ALL
