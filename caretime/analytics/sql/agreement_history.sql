WITH steps AS (
    SELECT *, if(op = 'delete', NULL, [from_parent_id, to_parent_id, during]) AS terms
    FROM (FROM raw_additional_agreements UNION BY NAME FROM raw_agreement_changes)
), effective AS (
    FROM steps
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT id AS agreement_id,
       (count(terms) OVER in_order)::INT AS version,
       from_parent_id, to_parent_id, during,
       updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to,
       lead(id) OVER in_order IS NULL AS is_current
FROM effective
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
QUALIFY terms IS NOT NULL
