WITH deletions AS (
    SELECT card_num, (
        SELECT min(extract_date) FROM (SELECT DISTINCT extract_date FROM bank_cards) d
        WHERE NOT EXISTS (FROM bank_cards b WHERE b.extract_date = d.extract_date AND b.card_num = h.card_num)
    ) AS day
    FROM (SELECT DISTINCT card_num FROM dim_cards_hist WHERE effective_to = '5999-12-01' AND deleted_flg = '0') h
)
SELECT card_num, account_num, effective_from, coalesce(day - INTERVAL 1 DAY, effective_to) AS effective_to, deleted_flg
FROM dim_cards_hist LEFT JOIN deletions USING (card_num)
UNION ALL
SELECT card_num, account_num, day, day - INTERVAL 1 DAY, '1'
FROM dim_cards_hist JOIN deletions USING (card_num)
WHERE day IS NOT NULL AND effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
