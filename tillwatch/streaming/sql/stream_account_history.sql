WITH gained AS (
    SELECT account AS account_num, valid_to, client,
        coalesce(update_dt, create_dt) AS effective_from, '0' AS deleted_flg
    FROM bank_accounts b
    WHERE coalesce(update_dt, create_dt) IS NOT NULL AND NOT EXISTS (
        FROM dim_accounts_hist h WHERE h.account_num = b.account AND h.effective_from = coalesce(update_dt, create_dt)
    )
    QUALIFY row_number() OVER (PARTITION BY account, coalesce(update_dt, create_dt) ORDER BY extract_date) = 1
)
SELECT * REPLACE (
    CASE
        WHEN account_num IN (SELECT account_num FROM gained)
        THEN coalesce(lead(effective_from) OVER w - INTERVAL 1 DAY, TIMESTAMP '5999-12-01')
        ELSE effective_to
    END AS effective_to
)
FROM (FROM dim_accounts_hist UNION ALL BY NAME FROM gained)
WINDOW w AS (PARTITION BY account_num ORDER BY effective_from)
