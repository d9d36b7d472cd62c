-- uses: current_sales
WITH offered AS (
    SELECT DISTINCT ON (l_order_lineitem_pk) * FROM stg_lineitem
    WHERE load_ts = (SELECT max(load_ts) FROM stg_lineitem)
    ORDER BY hashdiff DESC
)
SELECT
    CASE
        WHEN sales_key IS NULL THEN 'only_source'
        WHEN l_order_lineitem_pk IS NULL THEN 'only_mart'
        WHEN [s.extended_price, s.quantity, s.discount] IS DISTINCT FROM [m.extended_price, m.quantity, m.discount]
            THEN 'different'
        ELSE 'equal'
    END AS outcome,
    count(*) AS line_count,
    CAST(coalesce(sum(CAST(s.extended_price AS DECIMAL(20, 2)) * (1 - s.discount)), 0) AS DECIMAL(36, 4)) AS source_net,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS mart_net
FROM offered s FULL JOIN current_sales m ON sales_key = l_order_lineitem_pk
GROUP BY outcome
