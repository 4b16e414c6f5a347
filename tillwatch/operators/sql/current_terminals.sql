SELECT * FROM dim_terminals_hist
WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
QUALIFY row_number() OVER (
    PARTITION BY terminal_id
    ORDER BY effective_from DESC, terminal_type NULLS LAST, terminal_city NULLS LAST, terminal_address NULLS LAST
) = 1
