-- uses: snapshot_rows
WITH complete_days AS (
    SELECT * FROM snapshot_rows
    WHERE entity <> 'terminals'
    QUALIFY count(DISTINCT entity) OVER (PARTITION BY snapshot_date) = 3
)
SELECT * REPLACE (CASE WHEN changed THEN change_ts END AS change_ts)
FROM (
    SELECT entity, snapshot_date AS extract_date, entity_key, change_ts,
        coalesce(change_ts > (
            SELECT coalesce(max(change_ts), '-infinity') FROM complete_days e
            WHERE e.entity = s.entity AND e.snapshot_date < s.snapshot_date
        ), false) AS changed
    FROM complete_days s
)
