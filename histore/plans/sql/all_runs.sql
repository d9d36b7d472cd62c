SELECT run_ts FROM src_customer
UNION SELECT run_ts FROM src_orders
UNION SELECT run_ts FROM src_lineitem
UNION SELECT run_ts FROM customer_master
