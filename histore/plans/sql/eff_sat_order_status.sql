-- uses: order_status_intervals
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to) FROM order_status_intervals
