-- Every cell of the ten extracts as text, beside its column's name.
SELECT table_name, column_name, cell.text AS text, cell.kind AS duck_type
FROM (
    SELECT 'shop_orders' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM shop_orders
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM shop_customers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM order_items
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM order_payments
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_reviews' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM order_reviews
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM products
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sellers' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM sellers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category_translation' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0"
        FROM category_translation
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'zip_lookup' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM zip_lookup
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geolocation' AS table_name, * FROM (
        SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} AS "\0" FROM geolocation
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
