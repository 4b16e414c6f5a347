-- uses: history_rows
WITH referring AS (
    SELECT 'transaction_card' AS link, 'cards' AS entity, card_num AS ref_value FROM fact_transactions
    UNION ALL
    SELECT 'transaction_terminal', 'terminals', terminal FROM fact_transactions
    UNION ALL
    SELECT 'card_account', 'accounts', account_num FROM dim_cards_hist
    WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
    UNION ALL
    SELECT 'account_client', 'clients', client::VARCHAR FROM dim_accounts_hist
    WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
), targets AS (
    SELECT entity, CASE WHEN entity = 'cards' THEN rtrim(entity_key, ' ') ELSE entity_key END AS ref_value,
        bool_or(effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0') AS live
    FROM history_rows GROUP BY ALL
)
SELECT link, ref_value,
    CASE WHEN ref_value IS NULL THEN 'null_reference' WHEN live IS NULL THEN 'unknown' ELSE 'not_live' END AS problem,
    count(*) AS referring_rows
FROM referring LEFT JOIN targets USING (entity, ref_value)
WHERE live IS NOT TRUE
GROUP BY ALL
