SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM (
    SELECT 'raw_parents' AS table_name, 'household_id' AS column_name, household_id AS missing_id
    FROM raw_parents ANTI JOIN raw_households known ON known.id = household_id
    UNION ALL SELECT 'raw_schedules', 'parent_id', parent_id
    FROM raw_schedules ANTI JOIN raw_parents known ON known.id = parent_id
    UNION ALL SELECT 'raw_additional_agreements', 'from_parent_id', from_parent_id
    FROM raw_additional_agreements ANTI JOIN raw_parents known ON known.id = from_parent_id
    UNION ALL SELECT 'raw_additional_agreements', 'to_parent_id', to_parent_id
    FROM raw_additional_agreements ANTI JOIN raw_parents known ON known.id = to_parent_id
    UNION ALL SELECT 'raw_additional_agreements_details', 'additional_agreements_id',
                     additional_agreements_id
    FROM raw_additional_agreements_details
    ANTI JOIN raw_additional_agreements known ON known.id = additional_agreements_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
