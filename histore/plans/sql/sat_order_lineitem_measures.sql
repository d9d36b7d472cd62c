-- uses: stg_lineitem
-- Each step of the recursion is one run, and finds the newest ship date stored before the next.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY load_ts) AS run FROM stg_lineitem
),
progress (run, newest) AS (
    SELECT 1, CAST(NULL AS DATE)
    UNION ALL
    SELECT run + 1, greatest(newest, max(winning_date))
    FROM (
        SELECT p.run, p.newest, first(n.ship_date ORDER BY n.hashdiff DESC) AS winning_date
        FROM progress p
        LEFT JOIN numbered n
            ON n.run = p.run AND (p.run = 1 OR n.ship_date >= coalesce(p.newest, DATE '1992-01-02'))
        WHERE p.run < (SELECT max(run) FROM numbered)
        GROUP BY p.run, p.newest, n.l_order_lineitem_pk
    )
    GROUP BY run, newest
),
kept AS (
    SELECT DISTINCT ON (l_order_lineitem_pk, load_ts)
        l_order_lineitem_pk, quantity, extended_price, discount, tax, ship_date, commit_date, receipt_date,
        hashdiff, record_source, load_ts
    FROM numbered JOIN progress USING (run)
    WHERE run = 1 OR ship_date >= coalesce(newest, DATE '1992-01-02')
    ORDER BY hashdiff DESC
)
SELECT * FROM kept
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts)
