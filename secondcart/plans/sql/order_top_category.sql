SELECT order_id, category AS top_category, coalesce(spend, 0)::DECIMAL(18, 2) AS category_value
FROM order_category_spend
WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY category_value DESC, category DESC) = 1
