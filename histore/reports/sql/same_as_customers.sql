-- Walks outwards from every customer who is the least at all of their contact points.
WITH RECURSIVE points AS (
    SELECT c_custkey, 'phone ' || regexp_replace(c_phone, '[^0-9]', '', 'g') AS point
    FROM src_customer
    WHERE c_custkey IS NOT NULL AND regexp_matches(c_phone, '[1-9]')
    UNION
    SELECT
        c_custkey,
        'address ' || translate(trim(c_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM src_customer
    WHERE c_custkey IS NOT NULL AND trim(c_address, ' ') <> ''
),
spokes AS (
    SELECT c_custkey AS one, min(c_custkey) OVER (PARTITION BY point) AS other FROM points
),
ties AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
),
reached (origin, customer_id) AS (
    SELECT c_custkey, c_custkey FROM src_customer
    WHERE c_custkey IS NOT NULL AND c_custkey NOT IN (SELECT one FROM spokes WHERE other < one)
    UNION
    SELECT origin, other FROM reached JOIN ties ON one = customer_id WHERE other > origin
)
SELECT customer_id, min(origin) AS master_customer_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
