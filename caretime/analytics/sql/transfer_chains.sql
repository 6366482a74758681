-- uses: accepted, predecessors
WITH RECURSIVE traced AS (
    SELECT *, agreement_id AS root_id, 0 AS depth FROM predecessors WHERE predecessor_id IS NULL
    UNION ALL
    SELECT later.*, root_id, depth + 1
    FROM traced JOIN predecessors later ON later.predecessor_id = traced.agreement_id
)
SELECT traced.*,
       root.from_parent_id AS origin_parent_id,
       own.to_parent_id = root.from_parent_id AS returned
FROM traced
JOIN accepted own ON own.agreement_id = traced.agreement_id
JOIN accepted root ON root.agreement_id = root_id
