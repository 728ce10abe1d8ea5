-- Throughout, read clean_extract for clean_lines.
SELECT * FROM build_feature_table
