SELECT
    l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS part_id, l_suppkey AS supplier_id,
    l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount, l_tax AS tax,
    l_returnflag AS return_flag, l_linestatus AS line_status,
    l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
    l_shipinstruct AS ship_instruct, l_shipmode AS ship_mode, l_comment AS line_comment,
    'SNOWFLAKE_SAMPLE_DATA.TPCH_SF1:LINEITEM' AS record_source,
    run_ts AS load_ts,
    sha256(concat(l_orderkey, '')) AS h_order_pk,
    sha256(concat(l_partkey, '')) AS h_product_pk,
    sha256(concat(l_orderkey, '|', l_linenumber, '|', l_partkey)) AS l_order_lineitem_pk,
    sha256(concat(
        l_quantity, '|', l_extendedprice, '|', l_discount, '|', l_tax, '|',
        l_shipdate, '|', l_commitdate, '|', l_receiptdate, '|', record_source
    )) AS hashdiff
FROM src_lineitem
