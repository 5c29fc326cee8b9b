SELECT
    date_trunc('month', ts)::DATE AS order_month,
    count(*) AS n_orders,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS revenue
FROM valid_sales LEFT JOIN order_item_totals USING (order_id)
WHERE ts IS NOT NULL
GROUP BY ALL
