SELECT order_id, count(*) AS n_reviews, avg(review_score) AS review_score
FROM order_reviews
GROUP BY order_id
