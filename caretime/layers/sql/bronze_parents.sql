SELECT id AS parent_id, name AS parent_name, household_id, created_at, updated_at
FROM raw_parents
