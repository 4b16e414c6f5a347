-- uses: good_lines, load_blacklist_fact, stage_changed_rows
WITH days AS (
    SELECT 'transactions' AS source, file_date AS load_date FROM transaction_files
    UNION SELECT 'passport_blacklist', file_date FROM blacklist_files
    UNION SELECT entity, snapshot_date FROM snapshot_rows WHERE entity <> 'terminals'
), staged AS (
    SELECT 'transactions' AS source, file_date AS load_date, trans_date AS row_time FROM good_lines
    UNION ALL SELECT 'passport_blacklist', file_date, entry_dt FROM load_blacklist_fact
    UNION ALL SELECT entity, extract_date, change_ts FROM stage_changed_rows
), first_marks AS (
    SELECT 'transactions' AS source, max(trans_date) AS first_mark FROM fact_transactions
    UNION ALL SELECT 'passport_blacklist', max(entry_dt) FROM fact_blacklist
    UNION ALL SELECT entity, max(effective_from) FROM history_rows WHERE deleted_flg = '0' GROUP BY entity
), daily AS (
    SELECT source, load_date, count(row_time) AS staged_rows, max(row_time) AS latest
    FROM days LEFT JOIN staged USING (source, load_date) GROUP BY ALL
)
SELECT source, load_date,
    coalesce(last_value(latest IGNORE NULLS) OVER earlier, first_mark) AS old_mark,
    staged_rows,
    coalesce(latest, old_mark) AS new_mark
FROM daily LEFT JOIN first_marks USING (source)
WINDOW earlier AS (PARTITION BY source ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
