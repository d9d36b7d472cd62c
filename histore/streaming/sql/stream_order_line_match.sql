SELECT DISTINCT
    l.run_ts, l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS part_id, o_custkey AS customer_id
FROM src_lineitem l JOIN src_orders o ON o.run_ts = l.run_ts AND o_orderkey = l_orderkey
