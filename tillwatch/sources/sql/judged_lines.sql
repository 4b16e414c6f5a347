SELECT file_name, file_date, line_no, line_text, f,
    CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
        WHEN strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2]
            OR f[2] LIKE '0000%' THEN 'bad_date'
        WHEN NOT regexp_full_match(f[3], '(-?[0-9]{1,16}(,[0-9]{1,2})?)?') THEN 'bad_amount'
    END AS reason
FROM (SELECT *, string_split(line_text, ';') AS f FROM transaction_files WHERE line_no <> 1)
