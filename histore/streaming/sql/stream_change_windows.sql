SELECT
    date_trunc('hour', changed_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (c_custkey IS NULL) AS keyless_messages,
    count(*) FILTER (sent_at > changed_at + INTERVAL 1 HOUR) AS late_messages,
    max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT * FROM contact_feed)
GROUP BY window_start
