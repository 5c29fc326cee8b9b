SELECT
    review_id,
    order_id,
    count(*) AS n_rows,
    count(*) OVER (PARTITION BY review_id) AS n_orders,
    count(*) > 1 AS breaks_key
FROM order_reviews
GROUP BY review_id, order_id
QUALIFY sum(count(*)) OVER (PARTITION BY review_id) > 1
