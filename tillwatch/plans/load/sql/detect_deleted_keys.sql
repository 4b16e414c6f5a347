-- uses: snapshot_rows, history_rows
WITH latest AS (
    SELECT * FROM snapshot_rows QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entity)
), live AS (
    SELECT entity, entity_key, max(effective_from) AS live_since
    FROM history_rows
    WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0' AND entity_key IS NOT NULL
    GROUP BY ALL
)
SELECT live.*,
    (SELECT max(snapshot_date) FROM snapshot_rows s WHERE s.entity = live.entity AND s.entity_key = live.entity_key)
        AS last_seen
FROM live ANTI JOIN latest USING (entity, entity_key)
WHERE entity IN (SELECT entity FROM latest WHERE entity_key IS NOT NULL)
