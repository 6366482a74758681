SELECT parent_id, calendar, created_at, updated_at
FROM raw_schedules
