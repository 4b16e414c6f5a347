-- uses: snapshot_rows, loaded_histories
WITH latest AS (
    SELECT * FROM snapshot_rows WHERE entity <> 'terminals'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entity)
), held AS (
    SELECT entity, entity_key, true AS known,
        arg_max(vals, effective_from) FILTER (effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0') AS live_vals
    FROM loaded_histories GROUP BY ALL
)
SELECT entity, entity_key,
    CASE
        WHEN known IS NULL THEN 'never_loaded'
        WHEN live_vals IS NULL THEN 'not_live'
        WHEN live_vals IS DISTINCT FROM vals THEN 'stale_values'
    END AS problem,
    change_ts
FROM latest LEFT JOIN held USING (entity, entity_key)
WHERE problem IS NOT NULL
