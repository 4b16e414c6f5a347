SELECT *, NULL::DATE AS file_date FROM fact_blacklist
UNION ALL
SELECT passport_num, entry_dt, file_date
FROM blacklist_files b
WHERE entry_dt > (SELECT max(entry_dt) FROM fact_blacklist)
    AND NOT EXISTS (FROM blacklist_files e WHERE e.file_date < b.file_date AND e.entry_dt >= b.entry_dt)
