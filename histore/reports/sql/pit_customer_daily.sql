-- uses: pit_customer
WITH days AS (
    SELECT
        h_customer_pk,
        CAST(unnest(generate_series(
            date_trunc('day', load_ts),
            (SELECT max(run_ts) FROM (SELECT run_ts FROM src_customer UNION SELECT run_ts FROM customer_master)),
            INTERVAL 1 DAY
        )) AS DATE) AS snapshot_date
    FROM hub_customer
)
SELECT
    h_customer_pk AS hk_customer, snapshot_date,
    max(core_load_ts) AS core_load_ts, max(contact_load_ts) AS contact_load_ts, max(master_load_ts) AS master_load_ts
FROM days LEFT JOIN pit_customer p ON p.hk_customer = h_customer_pk AND CAST(as_of_ts AS DATE) <= snapshot_date
GROUP BY h_customer_pk, snapshot_date
