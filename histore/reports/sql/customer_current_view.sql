-- uses: customer_states
SELECT DISTINCT ON (h_customer_pk)
    h_customer_pk, bk_customer_id AS customer_id, load_ts AS first_seen_ts,
    customer_name, market_segment, phone, account_balance, customer_address,
    business_segment, vip_flag, manager_id, as_of_ts AS last_change_ts
FROM hub_customer LEFT JOIN customer_states USING (h_customer_pk)
ORDER BY as_of_ts DESC
