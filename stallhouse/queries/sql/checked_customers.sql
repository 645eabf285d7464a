-- Bronze customers with the columns that fail validation.
SELECT *,
    concat_ws(',',
        CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'customer_id' END,
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'name' END,
        CASE WHEN coalesce(trim(email, ' '), '') = '' THEN 'email' END,
        CASE WHEN coalesce(trim(address, ' '), '') = '' THEN 'address' END,
        CASE WHEN coalesce(trim(city, ' '), '') = '' THEN 'city' END,
        CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'country' END) AS reasons
FROM bronze_customer
