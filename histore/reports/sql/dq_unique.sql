WITH copies (table_name, run_ts, key_text, copies) AS (
    SELECT 'src_customer', run_ts, concat(c_custkey, ''), n
    FROM (SELECT *, count(*) AS n FROM src_customer GROUP BY ALL)
    UNION ALL
    SELECT 'src_orders', run_ts, concat(o_orderkey, ''), n
    FROM (SELECT *, count(*) AS n FROM src_orders GROUP BY ALL)
    UNION ALL
    SELECT 'src_lineitem', run_ts, concat(l_orderkey, '|', l_linenumber, '|', l_partkey), n
    FROM (SELECT *, count(*) AS n FROM src_lineitem GROUP BY ALL)
)
SELECT
    table_name, run_ts, sha256(key_text) AS hash_key,
    CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM copies
GROUP BY ALL
HAVING sum(copies) > 1
