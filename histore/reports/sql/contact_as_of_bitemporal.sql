WITH answers AS (
    SELECT
        request_id,
        max({'at': changed_at, 'id': change_id, 'balance': c_acctbal}) AS actual,
        max({'at': changed_at, 'id': change_id, 'balance': c_acctbal}) FILTER (sent_at <= as_of_ts) AS known
    FROM asof_requests LEFT JOIN contact_feed ON c_custkey = customer_id AND changed_at <= as_of_ts
    GROUP BY request_id
)
SELECT
    request_id,
    actual.id AS true_change_id, actual.balance AS true_balance,
    known.id AS known_change_id, known.balance AS known_balance
FROM answers
