WITH prefixes (table_name, prefix) AS (
    SELECT 'shop_customers', customer_zip_code_prefix FROM shop_customers
    UNION ALL
    SELECT 'sellers', seller_zip_code_prefix FROM sellers
),
padded AS (SELECT *, repeat('0', 5 - length(prefix)) || prefix AS whole FROM prefixes),
matched AS (
    SELECT
        *,
        prefix IN (SELECT spelling FROM padded_zip_lookup) AS as_written,
        whole IN (SELECT zip FROM padded_zip_lookup) AS when_padded,
        whole IN (SELECT zip FROM padded_zip_lookup WHERE has_point) AS located
    FROM padded
)
SELECT
    table_name,
    count(prefix) AS n_rows,
    count(*) FILTER (NOT as_written) AS n_unmatched_raw,
    count(*) FILTER (NOT when_padded) AS n_unmatched_padded,
    count(DISTINCT whole) FILTER (NOT when_padded) AS n_missing_prefixes,
    count(*) FILTER (when_padded AND NOT located) AS n_without_point
FROM (SELECT unnest(['shop_customers', 'sellers']) AS table_name)
LEFT JOIN matched USING (table_name)
GROUP BY table_name
