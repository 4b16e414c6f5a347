-- uses: load_account_history, source_history_drift
WITH corrections AS (
    SELECT account AS account_num, valid_to, client, extract_date + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS taken_at
    FROM bank_accounts
    WHERE extract_date = (SELECT max(extract_date) FROM bank_accounts)
        AND account IN (SELECT entity_key FROM source_history_drift WHERE entity = 'accounts')
)
SELECT h.* REPLACE (coalesce(taken_at - INTERVAL 1 DAY, effective_to) AS effective_to)
FROM load_account_history h
LEFT JOIN corrections c ON c.account_num = h.account_num AND effective_to = TIMESTAMP '5999-12-01'
UNION ALL
SELECT *, TIMESTAMP '5999-12-01', '0' FROM corrections
