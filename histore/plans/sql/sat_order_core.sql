-- uses: order_versions_by_lookback
SELECT * EXCLUDE (lookback) FROM order_versions_by_lookback WHERE lookback = 0
