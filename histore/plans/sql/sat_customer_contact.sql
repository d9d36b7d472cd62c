-- uses: stg_customer
WITH kept AS (
    SELECT DISTINCT ON (h_customer_pk, load_ts)
        h_customer_pk, phone, account_balance, customer_address,
        hd_customer_contact AS hashdiff, record_source, load_ts
    FROM stg_customer
    ORDER BY
        hd_customer_contact DESC,
        phone DESC NULLS LAST, account_balance DESC NULLS LAST, customer_address DESC NULLS LAST
)
SELECT * FROM kept
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY h_customer_pk ORDER BY load_ts)
