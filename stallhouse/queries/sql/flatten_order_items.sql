-- uses: message_lines
SELECT * EXCLUDE (event_time, fits, units, price) FROM message_lines
