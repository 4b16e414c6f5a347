-- uses: loaded_histories
SELECT entity_key AS card_num, vals[1] AS account_num, effective_from, effective_to, deleted_flg
FROM loaded_histories WHERE entity = 'cards'
