-- uses: stg_orders
-- The order satellite for lookbacks of 0 and 30 days. Each step of the recursion is one run.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY load_ts) AS run FROM stg_orders
),
progress (lookback, run, newest) AS (
    SELECT unnest([0, 30]), 1, CAST(NULL AS DATE)
    UNION ALL
    SELECT lookback, run + 1, greatest(newest, max(winning_date))
    FROM (
        SELECT p.lookback, p.run, p.newest, first(n.order_date ORDER BY n.hashdiff DESC) AS winning_date
        FROM progress p
        LEFT JOIN numbered n
            ON n.run = p.run AND (p.run = 1 OR n.order_date >= coalesce(p.newest, DATE '1992-01-01') - p.lookback)
        WHERE p.run < (SELECT max(run) FROM numbered)
        GROUP BY p.lookback, p.run, p.newest, n.h_order_pk
    )
    GROUP BY lookback, run, newest
),
kept AS (
    SELECT DISTINCT ON (lookback, h_order_pk, load_ts)
        lookback, h_order_pk, order_status, total_price, order_date, order_priority, clerk, ship_priority,
        order_comment, hashdiff, record_source, load_ts
    FROM numbered JOIN progress USING (run)
    WHERE run = 1 OR order_date >= coalesce(newest, DATE '1992-01-01') - lookback
    ORDER BY
        hashdiff DESC, order_status DESC NULLS LAST, total_price DESC NULLS LAST, order_date DESC NULLS LAST,
        order_priority DESC NULLS LAST, clerk DESC NULLS LAST, ship_priority DESC NULLS LAST,
        order_comment DESC NULLS LAST
)
SELECT * FROM kept
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY lookback, h_order_pk ORDER BY load_ts)
