-- uses: sat_order_core
WITH offered AS (
    SELECT DISTINCT ON (h_order_pk) * FROM stg_orders
    WHERE load_ts = (SELECT max(load_ts) FROM stg_orders)
    ORDER BY hashdiff DESC
),
held AS (
    SELECT DISTINCT ON (h_order_pk) * FROM sat_order_core ORDER BY load_ts DESC
)
SELECT
    h_order_pk, order_id, if(held.hashdiff IS NULL, 'missing', 'stale') AS problem,
    offered.order_date, offered.hashdiff AS source_hashdiff,
    held.order_status AS stored_status, held.hashdiff AS stored_hashdiff, held.load_ts AS stored_load_ts
FROM offered LEFT JOIN held USING (h_order_pk)
WHERE offered.hashdiff IS DISTINCT FROM held.hashdiff
