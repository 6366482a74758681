SELECT 'raw_households' AS table_name, 'id' AS key_name, id AS row_id, to_json(t) AS record
FROM raw_households t
UNION ALL SELECT 'raw_parents', 'id', id, to_json(t) FROM raw_parents t
UNION ALL SELECT 'raw_schedules', 'parent_id', parent_id, to_json(t) FROM raw_schedules t
UNION ALL SELECT 'raw_additional_agreements', 'id', id, to_json(t) FROM raw_additional_agreements t
UNION ALL SELECT 'raw_additional_agreements_details', 'additional_agreements_id',
                 additional_agreements_id, to_json(t)
FROM raw_additional_agreements_details t
