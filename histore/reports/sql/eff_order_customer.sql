-- uses: stg_orders
WITH owners AS (
    SELECT DISTINCT ON (h_order_pk, load_ts) h_order_pk, h_customer_pk, l_order_customer_pk, load_ts AS effective_from
    FROM stg_orders
    WHERE order_id IS NOT NULL
    ORDER BY h_customer_pk DESC
),
moves AS (
    SELECT * FROM owners
    QUALIFY h_customer_pk IS DISTINCT FROM lag(h_customer_pk) OVER (PARTITION BY h_order_pk ORDER BY effective_from)
)
SELECT
    *,
    strftime(lead(effective_from, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S') AS effective_to,
    lead(effective_from) OVER history IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY h_order_pk ORDER BY effective_from)
