-- uses: range_bounds
SELECT id AS agreement_id, from_parent_id, to_parent_id, during, start_time, end_time,
       created_at, updated_at, change_id AS last_change_id
FROM (
    FROM (FROM raw_additional_agreements UNION BY NAME FROM raw_agreement_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
)
LEFT JOIN range_bounds USING (during)
WHERE op IS DISTINCT FROM 'delete'
