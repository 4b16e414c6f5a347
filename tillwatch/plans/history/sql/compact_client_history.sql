SELECT * EXCLUDE (run) FROM (
    SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
        min(effective_from) AS effective_from, arg_max(effective_to, effective_from) AS effective_to,
        deleted_flg, count(*) AS merged_rows, run
    FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY effective_from) - row_number() OVER (
            PARTITION BY client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
                passport_valid_to, phone, deleted_flg
            ORDER BY effective_from
        ) AS run
        FROM dim_clients_hist
    )
    GROUP BY ALL
)
