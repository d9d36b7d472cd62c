WITH runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_run FROM (SELECT DISTINCT run_ts FROM src_lineitem)
),
clear AS (
    SELECT
        run_ts, concat(l_orderkey, '|', l_linenumber, '|', l_partkey) AS line,
        [CAST(l_suppkey AS VARCHAR), l_returnflag, l_linestatus, l_shipinstruct, l_shipmode, l_comment] AS untracked,
        struct_pack(l_quantity, l_extendedprice, l_discount, l_tax, l_shipdate, l_commitdate, l_receiptdate) AS tracked
    FROM (SELECT DISTINCT * FROM src_lineitem)
    QUALIFY count(*) OVER (PARTITION BY run_ts, line) = 1
),
pairs AS (
    SELECT r.run_ts, a.untracked AS earlier, b.untracked AS later, a.tracked IS NOT DISTINCT FROM b.tracked AS unseen
    FROM runs r JOIN clear b USING (run_ts) JOIN clear a ON a.line = b.line AND a.run_ts = r.previous_run
),
wanted AS (
    SELECT
        run_ts, unnest(range(1, 7)) AS place,
        unnest(['l_suppkey', 'l_returnflag', 'l_linestatus', 'l_shipinstruct', 'l_shipmode', 'l_comment'])
            AS column_name
    FROM runs
    WHERE previous_run IS NOT NULL
)
SELECT
    run_ts, column_name, count(unseen) AS lines_compared,
    count(*) FILTER (earlier[place] IS DISTINCT FROM later[place]) AS lines_changed,
    count(*) FILTER (earlier[place] IS DISTINCT FROM later[place] AND unseen) AS lines_unseen
FROM wanted LEFT JOIN pairs USING (run_ts)
GROUP BY ALL
