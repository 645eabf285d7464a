-- uses: scd2_products, new_or_changed_rows
SELECT * EXCLUDE (tech_id, valid_to, is_current), TIMESTAMP '2025-07-04' AS valid_to
FROM scd2_products SEMI JOIN new_or_changed_rows USING (product_id)
WHERE is_current
