-- uses: sat_order_core
WITH days AS (
    SELECT min(order_date) + CAST(unnest(range(least(max(order_date) - min(order_date) + 1, 18250))) AS INTEGER) AS d
    FROM sat_order_core
    HAVING count(order_date) > 0
)
SELECT
    d AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
    strftime(d, '%Y-%m') AS year_month, strftime(d, '%b') AS month_name,
    CAST(isodow(d) % 7 AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name, isodow(d) = 6 AS is_weekend
FROM days
