SELECT id AS household_id, name AS household_name, created_at, updated_at
FROM raw_households
