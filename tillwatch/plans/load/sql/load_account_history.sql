-- uses: loaded_histories
SELECT entity_key AS account_num, vals[1]::TIMESTAMP AS valid_to, vals[2]::BIGINT AS client,
    effective_from, effective_to, deleted_flg
FROM loaded_histories WHERE entity = 'accounts'
