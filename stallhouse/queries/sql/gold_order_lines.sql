-- uses: ranked_order_rows
SELECT * EXCLUDE (load_datetime, in_order, in_line) FROM ranked_order_rows WHERE in_line = 1
