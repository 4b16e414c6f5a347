-- uses: classify_transactions
SELECT terminal_city,
    row_number() OVER (PARTITION BY terminal_city ORDER BY alert_cards DESC, alerts DESC, terminal)::INT AS city_rank,
    terminal, transactions, alerts, alert_cards, alerts / transactions AS alert_rate
FROM (
    SELECT terminal_city, terminal, count(*) AS transactions, count(event_type) AS alerts,
        count(DISTINCT card_num) FILTER (event_type IS NOT NULL) AS alert_cards
    FROM classify_transactions WHERE terminal_city IS NOT NULL GROUP BY ALL
)
WHERE alerts > 0
QUALIFY city_rank <= 10
