-- uses: history_rows
WITH warehouse_rows AS (
    SELECT 'fact_transactions' AS table_name, trans_date AS row_time, trans_id::VARCHAR AS row_key,
        trans_date < TIMESTAMP '2025-05-15' - INTERVAL 20 MINUTE AS retired
    FROM fact_transactions
    UNION ALL
    SELECT 'dim_' || entity || '_hist', effective_from, entity_key,
        effective_to <> TIMESTAMP '5999-12-01' AND EXISTS (
            FROM history_rows later
            WHERE later.entity = h.entity AND later.entity_key = h.entity_key
                AND later.effective_from > h.effective_from AND later.effective_from <= TIMESTAMP '2025-05-15'
        )
    FROM history_rows h
)
SELECT table_name, if(retired, 'archive', 'active') AS tier, row_time::DATE AS row_day,
    count(*) AS row_count, count(DISTINCT row_key) AS distinct_keys
FROM warehouse_rows
GROUP BY ALL
