-- uses: good_lines
SELECT * EXCLUDE (line_no) FROM good_lines
