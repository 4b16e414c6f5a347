-- uses: card_sequences
SELECT trans_id, card_num, trans_date, city, next_trans_id, next_date, next_city
FROM card_sequences
WHERE city <> next_city AND next_date - trans_date < INTERVAL 1 HOUR
