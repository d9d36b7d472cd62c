-- uses: audit_requests, sat_customer_core, sat_customer_contact, bv_customer_master_sat
SELECT
    request_id,
    a.load_ts AS core_load_ts, customer_name, market_segment,
    b.load_ts AS contact_load_ts, phone, account_balance,
    c.load_ts AS master_load_ts, segment AS business_segment, vip_flag
FROM audit_requests
ASOF LEFT JOIN sat_customer_core a ON asked_customer = a.h_customer_pk AND as_of_ts >= a.load_ts
ASOF LEFT JOIN sat_customer_contact b ON asked_customer = b.h_customer_pk AND as_of_ts >= b.load_ts
ASOF LEFT JOIN bv_customer_master_sat c ON asked_customer = c.h_customer_pk AND as_of_ts >= c.load_ts
