WITH entities (key_name, n) AS (
    SELECT 'customer_id', count(*) FROM valid_sales GROUP BY customer_id
    UNION ALL
    SELECT 'customer_unique_id', count(*) FROM valid_sales
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT
    key_name,
    count(n) AS n_entities,
    max(n) AS max_orders,
    avg((n = 1)::INTEGER) AS single_share,
    avg((n > 1)::INTEGER) AS repeat_share
FROM (SELECT unnest(['customer_id', 'customer_unique_id']) AS key_name)
LEFT JOIN entities USING (key_name)
GROUP BY key_name
