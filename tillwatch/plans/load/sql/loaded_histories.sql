-- uses: snapshot_rows, history_rows, stage_changed_rows
WITH RECURSIVE days AS (
    SELECT entity, snapshot_date AS day, row_number() OVER (PARTITION BY entity ORDER BY snapshot_date) - 1 AS step
    FROM (SELECT DISTINCT entity, snapshot_date FROM snapshot_rows)
), state AS (
    SELECT 0::BIGINT AS step, * FROM history_rows WHERE entity <> 'terminals'
    UNION ALL (
        WITH judged AS (
            SELECT h.*, d.day, c.change_ts, h.effective_to = TIMESTAMP '5999-12-01' AS is_open,
                is_open AND h.deleted_flg = '0' AND s.entity_key IS NULL AS gone
            FROM state h
            JOIN days d USING (entity, step)
            LEFT JOIN snapshot_rows s ON s.entity = h.entity AND s.entity_key = h.entity_key AND s.snapshot_date = day
            LEFT JOIN stage_changed_rows c
                ON c.entity = h.entity AND c.entity_key = h.entity_key AND c.extract_date = day
        )
        SELECT step + 1, entity, entity_key, effective_from,
            CASE
                WHEN gone THEN day - INTERVAL 1 DAY
                WHEN is_open AND effective_from < change_ts THEN change_ts - INTERVAL 1 DAY
                ELSE effective_to
            END,
            deleted_flg, vals
        FROM judged
        UNION ALL
        SELECT step + 1, entity, entity_key, day, TIMESTAMP '5999-12-01', '1', vals FROM judged WHERE gone
        UNION ALL
        SELECT step + 1, c.entity, c.entity_key, c.change_ts, TIMESTAMP '5999-12-01', '0', s.vals
        FROM (SELECT DISTINCT entity, step, day FROM judged) d
        JOIN stage_changed_rows c ON c.entity = d.entity AND c.extract_date = day
        JOIN snapshot_rows s ON s.entity = c.entity AND s.entity_key = c.entity_key AND s.snapshot_date = day
    )
)
SELECT * FROM state QUALIFY step = max(step) OVER (PARTITION BY entity)
