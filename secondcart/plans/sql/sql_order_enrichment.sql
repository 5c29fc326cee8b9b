WITH items AS (
    SELECT order_id, sum(price) AS goods, sum(freight_value) AS freight
    FROM order_items GROUP BY order_id
),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
categories AS (
    SELECT
        order_id,
        first(category ORDER BY spend DESC NULLS LAST, category DESC NULLS LAST) AS winner
    FROM order_category_spend GROUP BY order_id
)
SELECT e.* REPLACE (
    goods::DECIMAL(18, 2) AS price,
    freight::DECIMAL(18, 2) AS freight_value,
    (goods + freight)::DECIMAL(18, 2) AS order_value,
    winner AS top_category,
    paid::DECIMAL(18, 2) AS payment_value,
    trunc(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INTEGER
        AS delivery_days,
    trunc(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INTEGER
        AS delay_days,
    CASE
        WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
        WHEN order_delivered_customer_date IS NOT NULL THEN 0
    END AS is_late
)
FROM order_enrichment e
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN categories USING (order_id)
WHERE order_status IS NOT NULL
