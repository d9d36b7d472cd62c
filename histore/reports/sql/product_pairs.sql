WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY l_partkey) AS orders
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM src_lineitem)
    WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT
    a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS orders_both, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT l_orderkey) FROM held) / (a.orders * b.orders) AS lift
FROM held a JOIN held b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY part_a, part_b, orders_a, orders_b
HAVING count(*) >= 2
