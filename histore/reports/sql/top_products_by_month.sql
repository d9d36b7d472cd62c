-- uses: current_sales
WITH sold AS (
    SELECT
        strftime(order_date_key, '%Y-%m') AS year_month, part_id, count(*) AS line_count,
        CAST(coalesce(sum(quantity), 0) AS DECIMAL(22, 2)) AS quantity,
        CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
    FROM current_sales
    WHERE order_date_key IS NOT NULL AND part_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    year_month,
    CAST(row_number() OVER (PARTITION BY year_month ORDER BY net_amount DESC, part_id) AS INTEGER) AS place,
    part_id, line_count, quantity, net_amount,
    net_amount / nullif(sum(net_amount) OVER (PARTITION BY year_month), 0) AS month_share
FROM sold
QUALIFY place <= 10
