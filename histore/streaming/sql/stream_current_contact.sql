SELECT DISTINCT ON (c_custkey)
    c_custkey AS customer_id, change_id,
    c_phone AS phone, c_acctbal AS account_balance, c_address AS customer_address,
    changed_at, min(changed_at) OVER (PARTITION BY c_custkey) AS first_changed_at
FROM contact_feed
WHERE c_custkey IS NOT NULL
ORDER BY changed_at DESC, change_id DESC
