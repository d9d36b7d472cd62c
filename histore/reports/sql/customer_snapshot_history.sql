WITH runs AS (
    SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run FROM (SELECT DISTINCT run_ts FROM src_customer)
),
kept AS (
    SELECT DISTINCT ON (c_custkey, run) c_custkey, run, run_ts,
        struct_pack(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment) AS state
    FROM src_customer JOIN runs USING (run_ts)
    WHERE c_custkey IS NOT NULL
    ORDER BY
        c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST,
        c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST
),
stretches AS (
    SELECT c_custkey, state, min(run_ts) AS valid_from, max(run) + 1 AS run
    FROM (SELECT *, run - row_number() OVER (PARTITION BY c_custkey, state ORDER BY run) AS stretch FROM kept)
    GROUP BY c_custkey, state, stretch
)
SELECT
    c_custkey, unnest(s.state), valid_from, runs.run_ts AS valid_to,
    CASE WHEN kept.run_ts IS NOT NULL THEN 'changed' WHEN runs.run_ts IS NOT NULL THEN 'deleted' END AS end_reason
FROM stretches s LEFT JOIN runs USING (run) LEFT JOIN kept USING (c_custkey, run)
