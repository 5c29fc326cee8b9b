-- Valid orders that have a person and a purchase time.
SELECT * FROM valid_sales WHERE customer_unique_id IS NOT NULL AND ts IS NOT NULL
