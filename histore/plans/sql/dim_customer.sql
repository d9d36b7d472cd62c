-- uses: customer_states
SELECT
    * EXCLUDE (as_of_ts),
    sha256(concat(h_customer_pk, '|', valid_from)) AS customer_key,
    lead(valid_from, 1, DATE '9999-12-31') OVER (PARTITION BY h_customer_pk ORDER BY valid_from) AS valid_to,
    as_of_ts = max(as_of_ts) OVER (PARTITION BY h_customer_pk) AS is_current,
    max(as_of_ts) OVER (PARTITION BY h_customer_pk) AS load_ts
FROM (SELECT DISTINCT ON (h_customer_pk, valid_from) * FROM customer_states ORDER BY as_of_ts DESC)
