WITH headers AS (
    SELECT o_orderkey AS order_id, max(o_totalprice) AS header_total
    FROM src_orders
    WHERE run_ts = (SELECT max(run_ts) FROM src_orders) AND o_orderkey IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT
        l_orderkey AS order_id, count(*) AS line_count,
        CAST(round(sum(
            CAST(l_extendedprice AS DECIMAL(20, 2)) * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))
        ), 2) AS DECIMAL(22, 2)) AS line_total
    FROM (SELECT DISTINCT * FROM src_lineitem WHERE run_ts = (SELECT max(run_ts) FROM src_lineitem))
    WHERE l_orderkey IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id,
    CASE
        WHEN headers.order_id IS NULL THEN 'no_header'
        WHEN lines.order_id IS NULL THEN 'no_lines'
        WHEN header_total - line_total IS NULL THEN 'unknown'
        WHEN abs(header_total - line_total) > 0.01 THEN 'differs'
    END AS problem,
    header_total, coalesce(line_count, 0) AS line_count, line_total,
    CAST(header_total - line_total AS DECIMAL(22, 2)) AS difference
FROM headers FULL JOIN lines USING (order_id)
WHERE problem IS NOT NULL
