-- uses: current_card_holders
SELECT d.*, count(DISTINCT trans_id) AS transactions, max(trans_date) AS last_use
FROM (
    SELECT card_num, 'account' AS document, valid_to AS expires_at, client_id, phone FROM current_card_holders
    UNION ALL
    SELECT card_num, 'passport', passport_valid_to, client_id, phone FROM current_card_holders
) d
LEFT JOIN fact_transactions USING (card_num)
WHERE expires_at >= TIMESTAMP '2025-05-30' AND expires_at < TIMESTAMP '2025-05-30' + INTERVAL 30 DAY
GROUP BY ALL
