WITH RECURSIVE listed AS (
    SELECT *, dense_rank() OVER (ORDER BY file_date) - 1 AS step
    FROM terminal_files
    WHERE terminal_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY file_date, terminal_id)
), state AS (
    -- A row of nulls keeps the recursion going when the history is empty.
    SELECT 0::BIGINT AS step, * FROM (FROM dim_terminals_hist UNION ALL BY NAME SELECT NULL AS deleted_flg)
    UNION ALL (
        WITH matched AS (
            SELECT h.*, d.file_date AS day, h.effective_to = TIMESTAMP '5999-12-01' AS is_open,
                l.terminal_id IS NOT NULL AS is_listed,
                is_open AND h.deleted_flg = '0' AND h.terminal_id IS NOT NULL AND NOT is_listed AS gone,
                is_open AND h.deleted_flg = '0' AND is_listed
                    AND h.terminal_type IS NOT DISTINCT FROM l.terminal_type
                    AND h.terminal_city IS NOT DISTINCT FROM l.terminal_city
                    AND h.terminal_address IS NOT DISTINCT FROM l.terminal_address AS same
            FROM state h
            JOIN (SELECT DISTINCT step, file_date FROM listed) d USING (step)
            LEFT JOIN listed l ON l.step = h.step AND l.terminal_id = h.terminal_id
        ), judged AS (
            SELECT *, is_listed AND NOT bool_or(same) OVER (PARTITION BY terminal_id) AS changed FROM matched
        )
        SELECT step + 1, COLUMNS('terminal_'), effective_from,
            CASE WHEN gone OR (is_open AND changed) THEN day - INTERVAL 1 DAY ELSE effective_to END, deleted_flg
        FROM judged
        UNION ALL
        SELECT step + 1, COLUMNS('terminal_'), day, TIMESTAMP '5999-12-01', '1' FROM judged WHERE gone
        UNION ALL
        SELECT step + 1, COLUMNS('terminal_'), file_date, TIMESTAMP '5999-12-01', '0'
        FROM listed l
        WHERE step IN (SELECT step FROM judged)
            AND NOT EXISTS (FROM judged j WHERE j.terminal_id = l.terminal_id AND j.same)
    )
)
SELECT * EXCLUDE (step) FROM state WHERE deleted_flg IS NOT NULL AND step = (SELECT max(step) FROM state)
