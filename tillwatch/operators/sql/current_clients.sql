SELECT * FROM dim_clients_hist
WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY effective_from DESC) = 1
