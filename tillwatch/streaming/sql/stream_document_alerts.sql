-- uses: linked_transactions
SELECT DISTINCT trans_id, trans_date AS event_dt, card_num, account_num, passport_num AS passport, phone,
    CASE
        WHEN listed OR passport_valid_to < trans_date::DATE THEN 'invalid passport'
        WHEN valid_to < trans_date::DATE THEN 'invalid account'
    END AS event_type
FROM linked_transactions
WHERE event_type IS NOT NULL
