-- uses: table_row_changes
SELECT * EXCLUDE (table_name) FROM table_row_changes WHERE table_name = 'WxAccountTable'
