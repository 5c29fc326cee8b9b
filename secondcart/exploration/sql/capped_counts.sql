WITH measures (measure, x, cap) AS (
    SELECT 'n_items', n_items, 6 FROM order_enrichment
    UNION ALL SELECT 'payment_installments', payment_installments, 12 FROM order_enrichment
    UNION ALL SELECT 'review_score', round_even(review_score, 0), NULL FROM order_enrichment
    UNION ALL SELECT 'frequency', frequency, 6 FROM customer_master_table
)
SELECT measure, least(x, cap)::INTEGER AS value, count(*) AS n
FROM measures
WHERE x IS NOT NULL
GROUP BY ALL
