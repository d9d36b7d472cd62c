-- uses: stg_lineitem
WITH kept AS (
    SELECT DISTINCT ON (l_order_lineitem_pk, load_ts)
        l_order_lineitem_pk, quantity, extended_price, discount, tax, ship_date, commit_date, receipt_date,
        hashdiff, record_source, load_ts
    FROM stg_lineitem
    ORDER BY hashdiff DESC
)
SELECT * FROM kept
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts)
