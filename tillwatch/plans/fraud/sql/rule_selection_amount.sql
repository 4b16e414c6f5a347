-- uses: card_sequences
SELECT trans_id, card_num, trans_date, amt, first_date, first_amt, second_amt
FROM card_sequences
WHERE after_falling_rejects AND trans_date - first_date < INTERVAL 20 MINUTE
