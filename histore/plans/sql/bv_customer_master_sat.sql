-- uses: hub_customer
-- A new customer always gets a row, so the newest hub time stored before a run is the hub's own.
WITH runs AS (
    SELECT
        r.run_ts,
        (SELECT max(m.run_ts) FROM customer_master m WHERE m.run_ts <= r.run_ts) AS edition,
        (SELECT max(h.load_ts) FROM hub_customer h WHERE h.load_ts < r.run_ts) AS newest_before
    FROM (SELECT run_ts FROM src_customer UNION SELECT run_ts FROM customer_master) r
),
examined AS (
    SELECT
        h.h_customer_pk,
        ifnull(m.segment, 'UNKNOWN') AS segment,
        ifnull(m.vip_flag, false) AS vip_flag,
        ifnull(m.manager_id, -1) AS manager_id,
        'SEED:CUSTOMER_MASTER' AS record_source,
        r.run_ts AS effective_from, r.run_ts AS load_ts, h.load_ts AS hub_load_ts
    FROM runs r
    JOIN hub_customer h ON h.load_ts BETWEEN coalesce(r.newest_before, '-infinity') AND r.run_ts
    LEFT JOIN customer_master m
        ON m.run_ts = r.edition AND TRY_CAST(trim(m.customer_id, ' ') AS DECIMAL(38, 0)) = h.bk_customer_id
),
kept AS (
    SELECT DISTINCT ON (h_customer_pk, load_ts)
        *, sha256(concat_ws('|', segment, vip_flag, manager_id, record_source)) AS hashdiff
    FROM examined
    ORDER BY hashdiff DESC
)
SELECT DISTINCT ON (h_customer_pk, hashdiff) * FROM kept ORDER BY load_ts
