SELECT p.*, last_file < (SELECT max(file_date) FROM blacklist_files) AS withdrawn,
    CASE
        WHEN passport_num IS NULL THEN 'no_passport'
        WHEN entry_dt IS NULL THEN 'no_date'
        WHEN EXISTS (FROM fact_blacklist f WHERE f.passport_num = p.passport_num AND f.entry_dt = p.entry_dt)
            THEN 'loaded'
        WHEN entry_dt > (SELECT max(entry_dt) FROM fact_blacklist)
            AND NOT EXISTS (FROM blacklist_files b WHERE b.file_date < p.first_file AND b.entry_dt >= p.entry_dt)
            THEN 'new'
        ELSE 'missed'
    END AS status
FROM (
    SELECT passport_num, entry_dt, min(file_date) AS first_file, max(file_date) AS last_file
    FROM blacklist_files GROUP BY ALL
) p
