SELECT * FROM extract_vendor_lines
