WITH kept AS (
    SELECT DISTINCT ON (c_custkey, changed_at)
        *, sha256(concat(c_phone, '|', c_acctbal, '|', c_address, '|FEED:CONTACT')) AS hashdiff
    FROM contact_feed
    WHERE c_custkey IS NOT NULL
    ORDER BY change_id DESC
),
changes AS (
    SELECT * FROM kept
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY c_custkey ORDER BY changed_at)
)
SELECT
    sha256(CAST(c_custkey AS VARCHAR)) AS h_customer_pk,
    changed_at AS effective_from,
    strftime(
        lead(changed_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY c_custkey ORDER BY changed_at),
        '%Y-%m-%d %H:%M:%S'
    ) AS effective_to,
    change_id, c_phone AS phone, c_acctbal AS account_balance, c_address AS customer_address, hashdiff
FROM changes
