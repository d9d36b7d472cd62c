-- uses: dim_date
SELECT * REPLACE (CAST(isodow(date_key) AS INTEGER) AS day_of_week, isodow(date_key) >= 6 AS is_weekend)
FROM dim_date
