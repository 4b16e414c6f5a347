-- uses: history_rows
SELECT entity, entity_key,
    count(*) AS n_rows,
    count(*) FILTER (effective_to = TIMESTAMP '5999-12-01') AS n_open,
    count(*) FILTER (effective_to < effective_from) AS n_inverted,
    count(*) FILTER (next_from > effective_to + INTERVAL 24 HOUR) AS n_gaps,
    count(*) FILTER (next_from <= effective_to) AS n_overlaps
FROM (
    SELECT *,
        lead(effective_from) OVER (PARTITION BY entity, entity_key ORDER BY effective_from, effective_to) AS next_from
    FROM history_rows WHERE entity_key IS NOT NULL
)
GROUP BY ALL
HAVING n_open <> 1 OR n_inverted > 0 OR n_gaps > 0 OR n_overlaps > 0
