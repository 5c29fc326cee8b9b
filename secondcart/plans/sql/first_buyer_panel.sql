SELECT m.*, first_order_id, first_purchase_ts, f.* EXCLUDE (order_id), split
FROM master_tables m
JOIN first_buyer_labels USING (customer_unique_id, snapshot_date)
JOIN order_engineered_features f ON f.order_id = first_order_id
