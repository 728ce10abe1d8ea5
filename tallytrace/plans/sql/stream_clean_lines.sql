SELECT * FROM clean_lines
