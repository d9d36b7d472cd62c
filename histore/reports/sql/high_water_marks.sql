-- uses: sat_order_core, sat_order_lineitem_measures
WITH offered (table_name, earliest, run_ts, day) AS (
    SELECT 'sat_order_core', DATE '1992-01-01', run_ts, o_orderdate FROM src_orders
    UNION ALL SELECT 'sat_order_lineitem_measures', DATE '1992-01-02', run_ts, l_shipdate FROM src_lineitem
),
kept (table_name, load_ts, day) AS (
    SELECT 'sat_order_core', load_ts, order_date FROM sat_order_core
    UNION ALL SELECT 'sat_order_lineitem_measures', load_ts, ship_date FROM sat_order_lineitem_measures
),
runs AS (
    SELECT
        table_name, run_ts,
        CASE WHEN run_ts > min(run_ts) OVER (PARTITION BY table_name) THEN coalesce(
            (SELECT max(day) FROM kept k WHERE k.table_name = r.table_name AND k.load_ts < r.run_ts), earliest
        ) END AS mark,
        (SELECT count(*) FROM kept k WHERE k.table_name = r.table_name AND k.load_ts = r.run_ts) AS rows_stored
    FROM (SELECT DISTINCT table_name, earliest, run_ts FROM offered) r
)
SELECT
    table_name, run_ts, mark,
    count(*) FILTER (mark IS NULL OR day >= mark) AS rows_admitted,
    count(*) FILTER (day < mark) AS rows_too_old,
    count(*) FILTER (mark IS NOT NULL AND day IS NULL) AS rows_undated,
    rows_stored
FROM offered JOIN runs USING (table_name, run_ts)
GROUP BY ALL
