-- Bronze sellers with the columns that fail validation.
SELECT *,
    concat_ws(',',
        CASE WHEN coalesce(trim(seller_id, ' '), '') = '' THEN 'seller_id' END,
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'name' END,
        CASE WHEN (lower(rtrim(category, ' '))
            IN ('electronics', 'home', 'clothing', 'books', 'beauty'))
            IS NOT TRUE THEN 'category' END,
        CASE WHEN (lower(rtrim(status, ' ')) IN ('active', 'pending', 'suspended'))
            IS NOT TRUE THEN 'status' END) AS reasons
FROM bronze_seller
