-- uses: customer_states
WITH kept AS (
    SELECT DISTINCT ON (touch.as_of_ts, s.h_customer_pk, s.valid_from) touch.as_of_ts AS run_ts, s.*
    FROM customer_states touch
    JOIN customer_states s ON s.h_customer_pk = touch.h_customer_pk AND s.as_of_ts <= touch.as_of_ts
    ORDER BY s.as_of_ts DESC
),
stood AS (
    SELECT
        *,
        lead(valid_from, 1, DATE '9999-12-31') OVER (PARTITION BY run_ts, h_customer_pk ORDER BY valid_from) AS valid_to
    FROM kept
),
compared AS (
    SELECT
        *, year(valid_to) = 9999 AS is_current,
        lag(year(valid_to) = 9999) OVER (PARTITION BY h_customer_pk, valid_from ORDER BY run_ts) AS was_current
    FROM stood
)
SELECT
    run_ts, h_customer_pk, valid_from,
    CASE
        WHEN was_current IS NULL THEN 'insert' WHEN is_current THEN 'overwrite' WHEN was_current THEN 'close'
        ELSE 'restate'
    END AS action,
    valid_to, is_current, market_segment, account_balance, vip_flag
FROM compared
