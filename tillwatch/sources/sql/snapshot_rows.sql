SELECT 'clients' AS entity, client_id::VARCHAR AS entity_key, extract_date AS snapshot_date,
    coalesce(update_dt, create_dt) AS change_ts,
    [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num, passport_valid_to::VARCHAR, phone] AS vals
FROM bank_clients
UNION ALL
SELECT 'accounts', account, extract_date, coalesce(update_dt, create_dt), [valid_to::VARCHAR, client::VARCHAR]
FROM bank_accounts
UNION ALL
SELECT 'cards', card_num, extract_date, coalesce(update_dt, create_dt), [account] FROM bank_cards
UNION ALL
SELECT 'terminals', terminal_id, file_date, NULL, [terminal_type, terminal_city, terminal_address] FROM terminal_files
