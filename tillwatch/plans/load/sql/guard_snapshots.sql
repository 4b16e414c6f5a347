-- uses: snapshot_rows, history_rows
WITH expected AS (
    SELECT DISTINCT unnest(['clients', 'accounts', 'cards', 'terminals']) AS entity, snapshot_date FROM snapshot_rows
), live AS (
    SELECT DISTINCT entity, entity_key FROM history_rows
    WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0' AND entity_key IS NOT NULL
), counted AS (
    SELECT e.entity, e.snapshot_date,
        count(s.entity) AS row_count,
        count(s.entity) - count(s.entity_key) AS null_keys,
        count(DISTINCT s.entity_key) AS distinct_keys,
        (SELECT count(*) FROM live WHERE live.entity = e.entity) AS live_keys,
        count(DISTINCT l.entity_key) AS missing_keys,
        count(DISTINCT s.entity_key) - count(DISTINCT k.entity_key) AS unseen_keys
    FROM expected e
    LEFT JOIN snapshot_rows s USING (entity, snapshot_date)
    LEFT JOIN live l ON l.entity = s.entity AND l.entity_key = s.entity_key
    LEFT JOIN (SELECT DISTINCT entity, entity_key FROM history_rows) k
        ON k.entity = s.entity AND k.entity_key = s.entity_key
    GROUP BY e.entity, e.snapshot_date
)
SELECT *, distinct_keys > 0 AND missing_keys <= 0.05 * live_keys AS accepted
FROM (SELECT * REPLACE (live_keys - missing_keys AS missing_keys) FROM counted)
