-- uses: order_status_intervals
SELECT
    m.h_order_pk, m.record_source, m.effective_from AS as_of_ts,
    max(i.effective_from) FILTER (i.effective_from <= m.effective_from AND m.effective_from < i.effective_to)
        AS eff_load_ts,
    m.effective_from AS load_ts
FROM order_status_intervals m JOIN order_status_intervals i USING (h_order_pk, record_source)
GROUP BY ALL
