SELECT
    table_name,
    count(*) // count(DISTINCT column_name) AS n_rows,
    count(DISTINCT column_name)::INTEGER AS n_columns
FROM source_cells
GROUP BY table_name
