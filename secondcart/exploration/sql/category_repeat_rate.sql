WITH rates AS (
    SELECT
        top_category,
        count(*) AS n_persons,
        sum(is_repeat)::BIGINT AS n_repeat,
        avg(is_repeat) AS repeat_rate
    FROM first_order_labels JOIN order_top_category ON order_id = first_order_id
    GROUP BY top_category
),
best AS (
    SELECT top_category, row_number() OVER (ORDER BY repeat_rate DESC, top_category) AS place
    FROM rates
    WHERE n_persons >= 800
    QUALIFY place <= 12
)
SELECT rates.*, place::INTEGER AS best_rank FROM rates LEFT JOIN best USING (top_category)
