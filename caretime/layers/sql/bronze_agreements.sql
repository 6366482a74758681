-- uses: range_bounds
SELECT id AS agreement_id, from_parent_id, to_parent_id, during, start_time, end_time,
       created_at, updated_at
FROM raw_additional_agreements LEFT JOIN range_bounds USING (during)
