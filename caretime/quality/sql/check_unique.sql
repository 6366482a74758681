-- uses: source_rows
SELECT table_name, row_id AS key_value, count(*) AS n_rows, count(DISTINCT record) AS n_versions
FROM source_rows
WHERE row_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
