-- uses: classify_transactions
SELECT ['city', 'rule', 'day', 'total'][1 + bit_count(grouping(event_day, event_type, terminal_city))] AS grain,
    event_day, event_type, terminal_city,
    count(*) AS alerts, count(DISTINCT client_id) AS distinct_clients,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, trans_date::DATE AS event_day FROM classify_transactions WHERE event_type IS NOT NULL)
GROUP BY ROLLUP (event_day, event_type, terminal_city)
