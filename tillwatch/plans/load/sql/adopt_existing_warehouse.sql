-- uses: history_rows
WITH warehouse_rows AS (
    SELECT 'fact_transactions' AS table_name, trans_date AS row_time, trans_id::VARCHAR AS row_key,
        coalesce(amt, 0) AS amount, NULL::INTEGER AS open_live, trans_date AS marked
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_blacklist', entry_dt, passport_num, NULL, NULL, entry_dt FROM fact_blacklist
    UNION ALL
    SELECT 'dim_' || entity || '_hist', effective_from, entity_key, NULL,
        (effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0')::INTEGER,
        CASE WHEN deleted_flg = '0' AND entity <> 'terminals' THEN effective_from END
    FROM history_rows
)
SELECT table_name, row_time::DATE AS row_day, count(*) AS row_count, count(DISTINCT row_key) AS distinct_keys,
    sum(amount)::DECIMAL(28, 2) AS total_amount, sum(open_live)::BIGINT AS open_live_rows,
    max(max(marked)) OVER (PARTITION BY table_name) AS mark
FROM warehouse_rows
GROUP BY table_name, row_day
