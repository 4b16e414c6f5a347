-- uses: snapshot_rows, history_rows
SELECT entity, snapshot_date AS extract_date, entity_key, change_ts
FROM snapshot_rows s
WHERE change_ts > (SELECT max(effective_from) FROM history_rows h WHERE h.entity = s.entity AND deleted_flg = '0')
    AND change_ts > (
        SELECT coalesce(max(change_ts), '-infinity') FROM snapshot_rows e
        WHERE e.entity = s.entity AND e.snapshot_date < s.snapshot_date
    )
