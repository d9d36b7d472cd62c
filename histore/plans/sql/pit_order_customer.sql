-- uses: lnk_order_customer
SELECT h_order_pk, h_customer_pk, record_source, load_ts AS as_of_ts, load_ts AS link_load_ts, load_ts
FROM lnk_order_customer
