-- uses: history_rows
WITH steps AS (
    SELECT entity, effective_from::DATE AS change_date, deleted_flg = '0' AS live,
        lag(deleted_flg = '0', 1, false) OVER w AS was_live,
        coalesce(lead(effective_from) OVER w, 'infinity')::DATE AS next_date
    FROM history_rows WHERE entity <> 'terminals'
    WINDOW w AS (PARTITION BY entity, entity_key ORDER BY effective_from)
)
SELECT entity, change_date,
    count(*) FILTER (live AND NOT was_live) AS opened,
    count(*) FILTER (live AND was_live) AS updated,
    count(*) FILTER (was_live AND NOT live) AS deleted,
    (
        SELECT count(*) FROM steps s
        WHERE s.entity = d.entity AND s.live AND s.change_date <= d.change_date AND d.change_date < s.next_date
    ) AS live_keys
FROM steps d
GROUP BY entity, change_date
