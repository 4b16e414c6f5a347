-- uses: good_lines
WITH delivered AS (
    SELECT 'transactions' AS feed, file_date, file_name FROM transaction_files
    UNION ALL
    SELECT 'terminals', file_date, strftime(file_date, 'terminals_%d%m%Y.xlsx') FROM terminal_files
    UNION ALL
    SELECT 'passport_blacklist', file_date, strftime(file_date, 'passport_blacklist_%d%m%Y.xlsx') FROM blacklist_files
), batches AS (
    SELECT file_date, min(trans_date) AS batch_ts FROM good_lines WHERE trans_date::DATE = file_date GROUP BY ALL
)
SELECT feed, file_date, file_name, count(*) AS row_count, batch_ts, batch_ts - INTERVAL 1 DAY AS prev_ts,
    CASE WHEN batch_ts IS NOT NULL THEN file_name || '.backup' END AS archive_name
FROM delivered LEFT JOIN batches USING (file_date)
GROUP BY ALL
