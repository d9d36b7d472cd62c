-- uses: stg_lineitem
SELECT part_id AS bk_part_id, h_product_pk, record_source, min(load_ts) AS load_ts
FROM stg_lineitem
GROUP BY ALL
