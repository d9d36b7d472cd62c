SELECT
    o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
    o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
    o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment,
    'SNOWFLAKE_SAMPLE_DATA.TPCH_SF1:ORDERS' AS record_source,
    sha256(concat(o_orderkey, '')) AS h_order_pk,
    sha256(concat(o_custkey, '')) AS h_customer_pk,
    sha256(concat(
        o_orderstatus, '|', o_totalprice, '|', o_orderdate, '|', o_orderpriority, '|',
        o_clerk, '|', o_shippriority, '|', o_comment, '|', record_source
    )) AS hashdiff,
    sha256(concat(o_orderkey, '|', o_custkey)) AS l_order_customer_pk,
    run_ts AS load_ts
FROM src_orders
