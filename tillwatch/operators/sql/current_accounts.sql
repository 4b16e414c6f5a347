SELECT * FROM dim_accounts_hist
WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY effective_from DESC) = 1
