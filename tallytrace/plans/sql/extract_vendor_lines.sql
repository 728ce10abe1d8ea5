SELECT * EXCLUDE (mandt, bukrs, gjahr) FROM keyed_vendor_lines
