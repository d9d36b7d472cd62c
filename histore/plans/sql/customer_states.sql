-- uses: pit_customer
-- Every change of a customer, with the attributes in force from then on.
SELECT
    hk_customer AS h_customer_pk, as_of_ts, CAST(as_of_ts AS DATE) AS valid_from,
    customer_name, market_segment, phone, account_balance, customer_address,
    segment AS business_segment, vip_flag, manager_id
FROM pit_customer
LEFT JOIN sat_customer_core a ON (a.h_customer_pk, a.load_ts) = (hk_customer, core_load_ts)
LEFT JOIN sat_customer_contact b ON (b.h_customer_pk, b.load_ts) = (hk_customer, contact_load_ts)
LEFT JOIN bv_customer_master_sat c ON (c.h_customer_pk, c.load_ts) = (hk_customer, master_load_ts)
