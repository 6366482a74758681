-- uses: source_rows
SELECT table_name, row_id, column_name, count(*) AS n_rows
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM source_rows)
WHERE json_type(record -> column_name) = 'NULL'
GROUP BY ALL
