-- uses: sat_customer_contact
WITH messages AS (
    SELECT DISTINCT ON (c_custkey, sent_at)
        sha256(concat(c_custkey, '')) AS h_customer_pk, c_phone, c_acctbal, c_address,
        sha256(concat(c_phone, '|', c_acctbal, '|', c_address, '|FEED:CONTACT')) AS hashdiff, 'FEED:CONTACT', sent_at
    FROM contact_feed
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM sat_customer_contact
UNION ALL
SELECT * FROM messages
QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (PARTITION BY h_customer_pk ORDER BY sent_at)
