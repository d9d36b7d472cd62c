-- uses: current_sales
WITH sold AS (
    SELECT product_key, p.part_id, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
    FROM dim_product p LEFT JOIN current_sales USING (product_key)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best AS place, CAST(sum(net_amount) OVER best AS DECIMAL(36, 4)) AS cumulative_net
    FROM sold
    WINDOW best AS (ORDER BY net_amount DESC, product_key)
)
SELECT
    *,
    CASE
        WHEN least(net_amount, sum(net_amount) OVER ()) <= 0 THEN 'C'
        WHEN 100 * (cumulative_net - net_amount) < 80 * sum(net_amount) OVER () THEN 'A'
        WHEN 100 * (cumulative_net - net_amount) < 95 * sum(net_amount) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
