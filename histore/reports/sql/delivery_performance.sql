-- uses: sat_order_lineitem_measures
WITH lines AS (
    SELECT DISTINCT ON (l_order_lineitem_pk) *, CAST(receipt_date - ship_date AS INTEGER) AS transit
    FROM sat_order_lineitem_measures
    ORDER BY load_ts DESC
)
SELECT
    strftime(ship_date, '%Y-%m') AS ship_month,
    count(*) AS shipped_lines,
    count(*) FILTER (transit >= 0) AS received_lines,
    count(*) FILTER (transit < 0) AS impossible_lines,
    count(*) FILTER (transit >= 0 AND receipt_date > commit_date) AS late_lines,
    avg(transit) FILTER (transit >= 0) AS mean_transit_days,
    (list(transit ORDER BY transit) FILTER (transit >= 0))[(9 * received_lines + 9) // 10] AS p90_transit_days
FROM lines
WHERE ship_date IS NOT NULL
GROUP BY ship_month
