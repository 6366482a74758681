-- uses: accepted
SELECT own.agreement_id, earlier.agreement_id AS predecessor_id
FROM accepted own
LEFT JOIN accepted earlier
    ON earlier.to_parent_id = own.from_parent_id AND earlier.created_at < own.created_at
    AND earlier.start_time <= own.start_time AND own.end_time <= earlier.end_time
QUALIFY row_number() OVER (PARTITION BY own.agreement_id
                           ORDER BY earlier.created_at DESC, earlier.agreement_id) = 1
