WITH cut AS (
    SELECT
        file_id, line_no,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}') AS well_formed,
        [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM master_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
),
typed AS (
    SELECT
        *,
        trim(cells[1], ' ') AS customer, lower(trim(cells[3], ' ')) AS vip, trim(cells[4], ' ') AS manager,
        CASE WHEN customer SIMILAR TO '-?[0-9]+(\.0)?' THEN TRY_CAST(customer AS BIGINT) END AS customer_number,
        CASE WHEN manager SIMILAR TO '-?[0-9]+(\.0)?' THEN TRY_CAST(manager AS BIGINT) END AS manager_number,
        CASE
            WHEN NOT well_formed THEN 'shape'
            WHEN customer_number IS NULL THEN 'customer_id'
            WHEN vip NOT IN ('', 'true', 'false') THEN 'vip_flag'
            WHEN manager <> '' AND manager_number IS NULL THEN 'manager_id'
        END AS problem
    FROM cut
)
SELECT
    file_id, line_no, customer_number AS customer_id, nullif(cells[2], '') AS segment,
    nullif(vip, '') = 'true' AS vip_flag, manager_number AS manager_id, problem
FROM typed WHERE problem IS NULL
UNION ALL
SELECT file_id, line_no, NULL, NULL, NULL, NULL, problem FROM typed WHERE problem IS NOT NULL
