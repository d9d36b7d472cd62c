-- uses: audit_requests, order_status_intervals
SELECT request_id, order_id, as_of_ts, order_status, effective_from, year(effective_to) = 9999 AS is_open
FROM audit_requests
LEFT JOIN order_status_intervals ON asked_order = h_order_pk AND effective_from <= as_of_ts AND as_of_ts < effective_to
