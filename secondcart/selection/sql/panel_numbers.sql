-- The panel's numeric candidates, one row per person and feature.
SELECT
    customer_unique_id, split, is_repeat,
    unnest(range(1, 25))::INTEGER AS position,
    unnest([
        'recency_days', 'tenure_days', 'frequency', 'monetary', 'avg_items', 'avg_order_value',
        'avg_freight_value', 'max_installments', 'avg_distance_km', 'freight_ratio',
        'avg_item_price', 'promised_lead_days', 'n_categories', 'avg_photos_qty',
        'avg_description_len', 'avg_product_weight_g', 'avg_product_volume_cm3', 'n_payment_types',
        'used_voucher', 'same_state_seller', 'purchase_month', 'purchase_dow', 'purchase_hour',
        'is_high_season'
    ]) AS feature,
    unnest([
        recency_days, tenure_days, frequency, monetary::DOUBLE, avg_items, avg_order_value,
        avg_freight_value, max_installments, avg_distance_km, freight_ratio,
        avg_item_price, promised_lead_days, n_categories, avg_photos_qty,
        avg_description_len, avg_product_weight_g, avg_product_volume_cm3, n_payment_types,
        used_voucher, same_state_seller, purchase_month, purchase_dow, purchase_hour,
        is_high_season
    ]) AS x
FROM first_buyer_panel
