-- uses: stg_customer
WITH kept AS (
    SELECT DISTINCT ON (h_customer_pk, load_ts)
        h_customer_pk, customer_name, market_segment, hd_customer_core AS hashdiff, record_source, load_ts
    FROM stg_customer
    ORDER BY hd_customer_core DESC, customer_name DESC NULLS LAST, market_segment DESC NULLS LAST
)
SELECT * FROM kept
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY h_customer_pk ORDER BY load_ts)
