SELECT
    order_id,
    freight_value::DOUBLE / nullif(order_value, 0)::DOUBLE AS freight_ratio,
    price::DOUBLE / nullif(n_items, 0) AS avg_item_price,
    floor(epoch(order_estimated_delivery_date - ts) / 86400)::INTEGER AS promised_lead_days,
    n_categories, avg_photos_qty, avg_description_len, avg_product_weight_g,
    avg_product_volume_cm3, n_payment_types, used_voucher,
    coalesce(seller_state = customer_state, false)::INTEGER AS same_state_seller,
    month(ts)::INTEGER AS purchase_month,
    (isodow(ts) - 1)::INTEGER AS purchase_dow,
    hour(ts)::INTEGER AS purchase_hour,
    (month(ts) >= 11)::INTEGER AS is_high_season,
    CASE
        WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'N'
        WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'NE'
        WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'CO'
        WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'SE'
        WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'S'
    END AS customer_region
FROM valid_sales
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN order_basket_profile USING (order_id)
LEFT JOIN order_payment_summary USING (order_id)
