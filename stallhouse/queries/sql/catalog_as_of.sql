-- uses: scd2_products, scd2_sellers
SELECT product_id, p.seller_id, p.name, p.category, unit_price, stock, p.valid_from,
    s.name AS seller_name, s.status AS seller_status
FROM scd2_products p
LEFT JOIN scd2_sellers s
    ON s.seller_id = p.seller_id AND s.valid_from <= TIMESTAMP '2024-06-02'
    AND (s.is_current OR s.valid_to > TIMESTAMP '2024-06-02')
WHERE p.valid_from <= TIMESTAMP '2024-06-02'
    AND (p.is_current OR p.valid_to > TIMESTAMP '2024-06-02')
