SELECT *,
    CASE
        WHEN terminal_id IS NULL THEN 'no_id'
        WHEN row_number() OVER (
            PARTITION BY file_date, terminal_id, terminal_type, terminal_city, terminal_address ORDER BY row_no
        ) > 1 THEN 'repeat'
        WHEN row_number() OVER (PARTITION BY file_date, terminal_id ORDER BY row_no) > 1 THEN 'conflict'
        WHEN terminal_city IS NULL THEN 'no_city'
        ELSE 'ok'
    END AS status
FROM terminal_files
