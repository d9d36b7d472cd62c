-- uses: customer_states
WITH changes (h_customer_pk, as_of_ts, place, satellite) AS (
    SELECT h_customer_pk, load_ts, 1, 'core' FROM sat_customer_core
    UNION ALL SELECT h_customer_pk, load_ts, 2, 'contact' FROM sat_customer_contact
    UNION ALL SELECT h_customer_pk, load_ts, 3, 'master' FROM bv_customer_master_sat
)
SELECT * EXCLUDE (valid_from)
FROM (SELECT h_customer_pk, as_of_ts, string_agg(satellite, ',' ORDER BY place) AS changed FROM changes GROUP BY ALL)
JOIN customer_states USING (h_customer_pk, as_of_ts)
