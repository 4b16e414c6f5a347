-- uses: loaded_histories
SELECT entity_key::BIGINT AS client_id, vals[1] AS last_name, vals[2] AS first_name, vals[3] AS patronymic,
    vals[4]::TIMESTAMP AS date_of_birth, vals[5] AS passport_num, vals[6]::TIMESTAMP AS passport_valid_to,
    vals[7] AS phone, effective_from, effective_to, deleted_flg
FROM loaded_histories WHERE entity = 'clients'
