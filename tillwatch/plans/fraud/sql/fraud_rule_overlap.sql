-- uses: judged_transactions
SELECT different_cities, invalid_passport, invalid_account, selection_amount,
    count(*) AS transactions, count(DISTINCT card_num) AS cards, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amount
FROM judged_transactions
GROUP BY ALL
