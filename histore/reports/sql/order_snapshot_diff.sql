WITH runs AS (
    SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_run FROM (SELECT DISTINCT run_ts FROM src_orders)
),
kept AS (
    SELECT DISTINCT ON (o_orderkey, run_ts) *
    FROM src_orders JOIN runs USING (run_ts)
    WHERE o_orderkey IS NOT NULL
    ORDER BY
        o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST,
        o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST,
        o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST
),
compared AS (
    SELECT
        coalesce(b.run_ts, a.next_run) AS run_ts,
        coalesce(b.o_orderkey, a.o_orderkey) AS order_id,
        CASE WHEN a.run_ts IS NULL THEN 'insert' WHEN b.run_ts IS NULL THEN 'delete' ELSE 'update' END AS action,
        concat_ws(
            ',',
            if(a.o_custkey IS DISTINCT FROM b.o_custkey, 'o_custkey', NULL),
            if(a.o_orderstatus IS DISTINCT FROM b.o_orderstatus, 'o_orderstatus', NULL),
            if(a.o_totalprice IS DISTINCT FROM b.o_totalprice, 'o_totalprice', NULL),
            if(a.o_orderdate IS DISTINCT FROM b.o_orderdate, 'o_orderdate', NULL),
            if(a.o_orderpriority IS DISTINCT FROM b.o_orderpriority, 'o_orderpriority', NULL),
            if(a.o_clerk IS DISTINCT FROM b.o_clerk, 'o_clerk', NULL),
            if(a.o_shippriority IS DISTINCT FROM b.o_shippriority, 'o_shippriority', NULL),
            if(a.o_comment IS DISTINCT FROM b.o_comment, 'o_comment', NULL)
        ) AS differing
    FROM kept a FULL JOIN kept b ON a.o_orderkey = b.o_orderkey AND a.next_run = b.run_ts
)
SELECT run_ts, order_id, action, if(action = 'update', differing, NULL) AS changed_columns
FROM compared
WHERE run_ts IS NOT NULL AND (action <> 'update' OR differing <> '')
