-- uses: stg_customer, stg_orders
WITH variants (table_name, hash_key, hashdiff, since_ts) AS (
    SELECT 'sat_customer_core', h_customer_pk, hd_customer_core, min(load_ts)
    FROM stg_customer
    GROUP BY h_customer_pk, hd_customer_core, customer_name, market_segment
    UNION ALL
    SELECT 'sat_customer_contact', h_customer_pk, hd_customer_contact, min(load_ts)
    FROM stg_customer
    GROUP BY h_customer_pk, hd_customer_contact, phone, account_balance, customer_address
    UNION ALL
    SELECT 'sat_order_core', h_order_pk, hashdiff, min(load_ts)
    FROM stg_orders
    GROUP BY
        h_order_pk, hashdiff, order_status, total_price, order_date, order_priority, clerk, ship_priority, order_comment
)
SELECT table_name, hash_key, hashdiff, count(*) AS variants, max(since_ts) AS last_variant_ts
FROM variants
GROUP BY ALL
HAVING count(*) > 1
