-- uses: sales_versions, pit_customer, all_runs
-- The whole merged fact as it stood after every run.
WITH stood AS (
    SELECT
        r.run_ts, s.*,
        coalesce(
            (
                SELECT min(n.valid_from)
                FROM (SELECT DISTINCT valid_from FROM sales_versions) n
                WHERE n.valid_from > s.valid_from AND n.valid_from <= r.run_ts
            ),
            r.run_ts
        ) AS refresh_run
    FROM all_runs r JOIN sales_versions s ON s.valid_from <= r.run_ts
)
SELECT
    * REPLACE (valid_to > run_ts AS is_current),
    sha256(h_customer_pk || '|' || (
        SELECT CAST(max(p.as_of_ts) AS DATE)
        FROM pit_customer p
        WHERE p.hk_customer = stood.h_customer_pk
            AND p.as_of_ts <= stood.refresh_run
            AND CAST(p.as_of_ts AS DATE) <= CAST(stood.valid_from AS DATE)
    )) AS customer_key,
    CASE WHEN valid_to > run_ts THEN refresh_run ELSE valid_to END AS load_ts
FROM stood
