-- uses: rule_selection_amount
WITH RECURSIVE visits AS (
    SELECT DISTINCT card_num, terminal, card_num IN (SELECT card_num FROM rule_selection_amount) AS suspect
    FROM fact_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), arcs AS (
    SELECT 'card ' || card_num AS node, 'terminal ' || terminal AS neighbour, suspect FROM visits
    UNION ALL
    SELECT 'terminal ' || terminal, 'card ' || card_num, false FROM visits
), nodes AS (
    SELECT node, count(*) AS degree,
        if(bool_or(suspect), 1 / (SELECT count(DISTINCT card_num) FROM visits WHERE suspect), 0) AS seed
    FROM arcs GROUP BY node
), scores AS (
    SELECT 0 AS step, node, degree, seed AS score FROM nodes
    UNION ALL
    SELECT s.step + 1, n.node, n.degree, 0.15 * n.seed + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN arcs a ON a.node = s.node JOIN nodes n ON n.node = a.neighbour
    WHERE s.step < 10
    GROUP BY s.step, n.node, n.degree, n.seed
)
SELECT terminal, count(*) AS cards, count(*) FILTER (suspect) AS suspect_cards, score AS risk
FROM visits JOIN scores ON node = 'terminal ' || terminal AND step = 10
GROUP BY ALL
