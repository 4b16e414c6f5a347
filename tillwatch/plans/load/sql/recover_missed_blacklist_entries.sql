-- uses: load_blacklist_fact
SELECT * FROM load_blacklist_fact
UNION ALL
SELECT DISTINCT passport_num, entry_dt, file_date
FROM blacklist_files ANTI JOIN load_blacklist_fact USING (passport_num, entry_dt)
WHERE file_date = (SELECT max(file_date) FROM blacklist_files) AND passport_num IS NOT NULL AND entry_dt IS NOT NULL
