-- uses: checked_customers
SELECT * EXCLUDE (reasons) FROM checked_customers WHERE reasons = ''
