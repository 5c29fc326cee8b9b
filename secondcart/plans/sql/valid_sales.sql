-- Valid orders with their buyers.
SELECT *, order_purchase_timestamp AS ts
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
