-- uses: sat_customer_core, sat_customer_contact, bv_customer_master_sat
WITH moments (hk_customer, as_of_ts) AS (
    SELECT h_customer_pk, load_ts FROM sat_customer_core
    UNION SELECT h_customer_pk, load_ts FROM sat_customer_contact
    UNION SELECT h_customer_pk, load_ts FROM bv_customer_master_sat
)
SELECT
    moments.*,
    core.load_ts AS core_load_ts, contact.load_ts AS contact_load_ts, master.load_ts AS master_load_ts,
    as_of_ts AS load_ts
FROM moments
ASOF LEFT JOIN sat_customer_core core ON hk_customer = core.h_customer_pk AND as_of_ts >= core.load_ts
ASOF LEFT JOIN sat_customer_contact contact ON hk_customer = contact.h_customer_pk AND as_of_ts >= contact.load_ts
ASOF LEFT JOIN bv_customer_master_sat master ON hk_customer = master.h_customer_pk AND as_of_ts >= master.load_ts
