-- uses: current_sales, dim_customer
SELECT
    manager_id, count(*) AS customer_count, count(*) FILTER (vip_flag) AS vip_count, count(lines) AS buyer_count,
    CAST(coalesce(sum(account_balance), 0) AS DECIMAL(22, 2)) AS total_balance,
    CAST(coalesce(sum(net), 0) AS DECIMAL(36, 4)) AS net_amount,
    CAST(coalesce(sum(net) FILTER (vip_flag), 0) AS DECIMAL(36, 4)) AS vip_net_amount
FROM dim_customer
LEFT JOIN (SELECT h_customer_pk, count(*) AS lines, sum(net_amount) AS net FROM current_sales GROUP BY ALL)
    USING (h_customer_pk)
WHERE is_current
GROUP BY manager_id
