SELECT
    c_custkey AS customer_id, c_name AS customer_name, c_address AS customer_address,
    c_nationkey AS nation_id, c_phone AS phone, c_acctbal AS account_balance,
    c_mktsegment AS market_segment, c_comment AS customer_comment,
    'SNOWFLAKE_SAMPLE_DATA.TPCH_SF1:CUSTOMER' AS record_source,
    sha256(concat(c_custkey, '')) AS h_customer_pk,
    sha256(concat(c_name, '|', c_mktsegment, '|', record_source)) AS hd_customer_core,
    sha256(concat(c_phone, '|', c_acctbal, '|', c_address, '|', record_source)) AS hd_customer_contact,
    run_ts AS load_ts
FROM src_customer
