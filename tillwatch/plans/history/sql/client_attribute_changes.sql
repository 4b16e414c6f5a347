WITH texts AS (
    SELECT client_id, effective_from, [
        last_name, first_name, patronymic, strftime(date_of_birth, '%Y-%m-%d %H:%M:%S'), passport_num,
        strftime(passport_valid_to, '%Y-%m-%d %H:%M:%S'), phone, deleted_flg
    ] AS now
    FROM dim_clients_hist
)
SELECT * FROM (
    SELECT client_id, effective_from AS changed_at,
        unnest([
            'last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
            'passport_valid_to', 'phone', 'deleted_flg'
        ]) AS attribute,
        unnest(earlier) AS old_value,
        unnest(now) AS new_value
    FROM (SELECT *, lag(now) OVER (PARTITION BY client_id ORDER BY effective_from) AS earlier FROM texts)
    WHERE earlier IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
