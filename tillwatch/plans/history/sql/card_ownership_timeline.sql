WITH instants AS (
    SELECT card_num, effective_from AS instant FROM dim_cards_hist
    UNION
    SELECT card_num, a.effective_from FROM dim_cards_hist JOIN dim_accounts_hist a USING (account_num)
), states AS (
    SELECT i.card_num, instant, c.deleted_flg = '0' AS live, c.account_num,
        CASE WHEN a.deleted_flg = '0' THEN a.client END AS client
    FROM instants i
    ASOF JOIN dim_cards_hist c ON c.card_num = i.card_num AND c.effective_from <= i.instant
    ASOF LEFT JOIN dim_accounts_hist a ON a.account_num = c.account_num AND a.effective_from <= i.instant
), changes AS (
    SELECT * FROM states
    QUALIFY (live, account_num, client) IS DISTINCT FROM
        lag((live, account_num, client)) OVER (PARTITION BY card_num ORDER BY instant)
)
SELECT card_num, instant AS period_start, lead(instant) OVER (PARTITION BY card_num ORDER BY instant) AS period_end,
    account_num, client
FROM changes
QUALIFY live
