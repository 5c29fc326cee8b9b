SELECT
    order_id, customer_unique_id, customer_state, customer_zip_code_prefix, order_status,
    order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    n_items, price, freight_value, order_value, n_sellers, top_category,
    payment_type, payment_installments, payment_value, review_score,
    floor(epoch(order_delivered_customer_date - ts) / 86400)::INTEGER AS delivery_days,
    floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INTEGER
        AS delay_days,
    CASE WHEN delay_days > 0 THEN 1 WHEN order_delivered_customer_date IS NOT NULL THEN 0 END
        AS is_late,
    distance_km
FROM valid_sales
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN order_top_category USING (order_id)
LEFT JOIN order_payment_summary USING (order_id)
LEFT JOIN order_review_score USING (order_id)
LEFT JOIN order_distance USING (order_id)
