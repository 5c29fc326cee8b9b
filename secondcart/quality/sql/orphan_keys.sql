SELECT child_table, column_name, value AS missing_key, parent_table, count(*) AS n_rows
FROM foreign_key_rows
WHERE orphan AND value IS NOT NULL AND child_table <> 'products'
GROUP BY ALL
