WITH points AS (
    SELECT zip, cos(phi) * cos(theta) AS x, cos(phi) * sin(theta) AS y, sin(phi) AS z
    FROM padded_zip_lookup
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY length(spelling) DESC) = 1 AND has_point
),
arcs AS (
    -- The angle between two unit vectors, from the lengths of their difference and their sum.
    SELECT
        order_id,
        2 * atan2(
            sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)),
            sqrt(pow(a.x + b.x, 2) + pow(a.y + b.y, 2) + pow(a.z + b.z, 2))
        ) AS angle
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN sellers USING (seller_id)
    JOIN points a
        ON a.zip = repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix
    JOIN points b
        ON b.zip = repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
)
SELECT order_id, count(*) AS n_measured, avg(6371 * angle) AS distance_km
FROM arcs
GROUP BY order_id
