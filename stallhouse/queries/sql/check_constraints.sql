-- uses: typed_orders, typed_clicks, typed_products
WITH counted AS (
    SELECT 'orders' AS table_name, MAP {
        'order_id unique': count(order_id) - count(DISTINCT order_id),
        'order_id not_null': count(*) - count(order_id),
        'product_id not_null': count(*) - count(product_id),
        'customer_id not_null': count(*) - count(customer_id),
        'quantity not_null': count(*) - count(units),
        'unit_price not_null': count(*) - count(price),
        'status not_null': count(*) - count(status),
        'order_timestamp not_null': count(*) - count(time),
        'quantity range': count(*) FILTER (units NOT BETWEEN 1 AND 999),
        'unit_price range': count(*) FILTER (price < 0 OR price >= 10000),
        'status allowed': count(status) FILTER (contains(reasons, 'status'))
    } AS counts
    FROM typed_orders
    UNION ALL
    SELECT 'clickstream', MAP {
        'event_id unique': count(event_id) - count(DISTINCT event_id),
        'event_id not_null': count(*) - count(event_id),
        'session_id not_null': count(*) - count(session_id),
        'url not_null': count(*) - count(url),
        'event_type not_null': count(*) - count(event_type),
        'event_timestamp not_null': count(*) - count(time),
        'event_type allowed': count(event_type) FILTER (contains(reasons, 'event_type')),
        'url length': count(*) FILTER (length(rtrim(url, ' ')) > 1000),
        'event_type length': count(*) FILTER (length(rtrim(event_type, ' ')) > 20)
    }
    FROM typed_clicks
    UNION ALL
    SELECT 'product', MAP {
        'seller_id not_null': count(*) - count(seller_id),
        'name not_null': count(*) - count(name),
        'category not_null': count(*) - count(category),
        'unit_price not_null': count(*) - count(price),
        'stock not_null': count(*) - count(stock),
        'unit_price range': count(*) FILTER (price NOT BETWEEN 0.01 AND 10000),
        'stock range': count(*) FILTER (stock NOT BETWEEN 0 AND 10000),
        'category length': count(*) FILTER (length(rtrim(category, ' ')) > 50)
    }
    FROM typed_products
    UNION ALL
    SELECT 'seller', MAP {
        'seller_id not_null': count(*) - count(seller_id),
        'name not_null': count(*) - count(name),
        'category not_null': count(*) - count(category),
        'status not_null': count(*) - count(status),
        'category length': count(*) FILTER (length(rtrim(category, ' ')) > 50),
        'status length': count(*) FILTER (length(rtrim(status, ' ')) > 20)
    }
    FROM bronze_seller
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name,
    split_part(entry.key, ' ', 2) AS rule_name, entry.value AS violations
FROM (SELECT table_name, unnest(map_entries(counts)) AS entry FROM counted)
