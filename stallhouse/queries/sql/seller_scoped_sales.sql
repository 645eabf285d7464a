-- uses: audited_principals, sales_by_seller
SELECT *
FROM audited_principals JOIN sales_by_seller ON principal = 'sqladmin' OR principal = seller_id
