WITH compared AS (
    SELECT
        a.order_id IS NOT NULL AND w.order_id IS NOT NULL AS in_both,
        unnest([
            {field: 'presence', differs: a.order_id IS DISTINCT FROM w.order_id},
            {field: 'delivery_days', differs: a.delivery_days IS DISTINCT FROM w.delivery_days},
            {field: 'delay_days', differs: a.delay_days IS DISTINCT FROM w.delay_days},
            {field: 'is_late', differs: a.is_late IS DISTINCT FROM w.is_late},
            {field: 'top_category', differs: a.top_category IS DISTINCT FROM w.top_category},
            {field: 'order_value', differs: a.order_value IS DISTINCT FROM w.order_value},
            {field: 'payment_value', differs: a.payment_value IS DISTINCT FROM w.payment_value}
        ], recursive := true)
    FROM order_enrichment a FULL JOIN sql_order_enrichment w ON a.order_id = w.order_id
)
SELECT
    field,
    count(*) FILTER (counts) AS n_compared,
    count(*) FILTER (counts AND differs) AS n_different,
    avg(differs::INTEGER) FILTER (counts) AS share_different
FROM (SELECT *, in_both OR field = 'presence' AS counts FROM compared)
GROUP BY field
