WITH orders AS (
    SELECT *, count(customer_unique_id) OVER (PARTITION BY customer_unique_id) > 1 AS repeats
    FROM valid_sales LEFT JOIN order_item_totals USING (order_id)
),
segments AS (
    SELECT
        if(repeats, 'repeat', 'single') AS segment,
        count(DISTINCT customer_unique_id) AS n_persons,
        count(*) AS n_orders,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
    FROM orders
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share FROM segments
