SELECT parent.id AS parent_id, parent.name AS parent_name, household_id, home.name AS household_name
FROM raw_parents parent JOIN raw_households home ON home.id = household_id
