-- uses: current_sales
WITH days AS (
    SELECT date_key, count(sales_key) AS line_count, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(36, 4)) AS net_amount
    FROM dim_date LEFT JOIN current_sales ON order_date_key = date_key
    GROUP BY date_key
)
SELECT
    d.*,
    CAST(sum(d.net_amount) OVER (ORDER BY d.date_key RANGE INTERVAL 6 DAYS PRECEDING) AS DECIMAL(36, 4)) AS net_7_days,
    CAST(sum(d.net_amount) OVER (PARTITION BY year(d.date_key) ORDER BY d.date_key) AS DECIMAL(36, 4))
        AS net_year_to_date,
    earlier.net_amount AS net_year_before
FROM days d LEFT JOIN days earlier ON earlier.date_key = d.date_key - 364
