WITH RECURSIVE listed AS (
    SELECT *, dense_rank() OVER (ORDER BY file_date) - 1 AS step FROM terminal_files WHERE terminal_id IS NOT NULL
), state AS (
    -- A row of nulls keeps the recursion going when the history is empty.
    SELECT 0::BIGINT AS step, * FROM (FROM dim_terminals_hist UNION ALL BY NAME SELECT NULL AS deleted_flg)
    UNION ALL (
        WITH judged AS (
            SELECT h.*, d.file_date AS day,
                h.effective_to = TIMESTAMP '5999-12-01' AND h.deleted_flg = '0' AND h.terminal_id IS NOT NULL
                    AND NOT EXISTS (FROM listed l WHERE l.step = h.step AND l.terminal_id = h.terminal_id) AS gone
            FROM state h JOIN (SELECT DISTINCT step, file_date FROM listed) d USING (step)
        )
        SELECT step + 1, COLUMNS('terminal_'), effective_from,
            CASE WHEN gone THEN day - INTERVAL 1 DAY ELSE effective_to END, deleted_flg
        FROM judged
        UNION ALL
        SELECT step + 1, COLUMNS('terminal_'), day, TIMESTAMP '5999-12-01', '1' FROM judged WHERE gone
        UNION ALL
        SELECT step + 1, COLUMNS('terminal_'), file_date + INTERVAL 1 DAY, TIMESTAMP '5999-12-01', '0'
        FROM listed l
        WHERE step IN (SELECT step FROM judged) AND NOT EXISTS (FROM judged j WHERE j.terminal_id = l.terminal_id)
    )
)
SELECT * EXCLUDE (step) FROM state WHERE deleted_flg IS NOT NULL AND step = (SELECT max(step) FROM state)
