WITH cells (table_name, run_ts, column_name, is_null) AS (
    SELECT 'src_customer', run_ts, unnest(['c_custkey', 'c_name']), unnest([c_custkey IS NULL, c_name IS NULL])
    FROM src_customer
    UNION ALL
    SELECT
        'src_orders', run_ts,
        unnest(['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_orderdate']),
        unnest([o_orderkey IS NULL, o_custkey IS NULL, o_orderstatus IS NULL, o_orderdate IS NULL])
    FROM src_orders
    UNION ALL
    SELECT
        'src_lineitem', run_ts,
        unnest(['l_orderkey', 'l_linenumber', 'l_partkey', 'l_extendedprice', 'l_discount', 'l_shipdate']),
        unnest([
            l_orderkey IS NULL, l_linenumber IS NULL, l_partkey IS NULL,
            l_extendedprice IS NULL, l_discount IS NULL, l_shipdate IS NULL
        ])
    FROM src_lineitem
)
SELECT
    table_name, column_name, run_ts,
    count(*) AS rows_checked, count(*) FILTER (is_null) AS null_rows, NOT bool_or(is_null) AS passed
FROM cells
GROUP BY ALL
