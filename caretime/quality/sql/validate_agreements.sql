-- uses: bronze_agreements
SELECT agreement_id, from_parent_id, to_parent_id, start_time, end_time,
       CASE WHEN from_parent_id IS NULL OR to_parent_id IS NULL THEN 'missing_parent'
            WHEN start_time IS NULL OR end_time IS NULL THEN 'unreadable_range'
            WHEN start_time >= end_time THEN 'empty_range'
            WHEN from_parent_id = to_parent_id THEN 'self_transfer'
            WHEN giver.id IS NULL OR receiver.id IS NULL THEN 'unknown_parent'
            ELSE 'accepted' END AS status,
       coalesce(giver.household_id = receiver.household_id, false) AS same_household,
       copies
FROM (
    SELECT agreement_id, from_parent_id, to_parent_id,
           date_trunc('second', start_time) AS start_time,
           date_trunc('second', end_time) AS end_time,
           count(*) AS copies
    FROM bronze_agreements
    GROUP BY ALL
)
LEFT JOIN raw_parents giver ON giver.id = from_parent_id
LEFT JOIN raw_parents receiver ON receiver.id = to_parent_id
