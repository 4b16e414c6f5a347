SELECT 'clients' AS entity, client_id::VARCHAR AS entity_key, effective_from, effective_to, deleted_flg,
    [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num, passport_valid_to::VARCHAR, phone] AS vals
FROM dim_clients_hist
UNION ALL
SELECT 'accounts', account_num, effective_from, effective_to, deleted_flg, [valid_to::VARCHAR, client::VARCHAR]
FROM dim_accounts_hist
UNION ALL
SELECT 'cards', card_num, effective_from, effective_to, deleted_flg, [account_num] FROM dim_cards_hist
UNION ALL
SELECT 'terminals', terminal_id, effective_from, effective_to, deleted_flg,
    [terminal_type, terminal_city, terminal_address]
FROM dim_terminals_hist
