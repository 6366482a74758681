-- uses: accepted, all_parents
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([giver.household_id, receiver.household_id]) AS near,
                    unnest([receiver.household_id, giver.household_id]) AS far
    FROM accepted
    JOIN all_parents giver ON giver.parent_id = from_parent_id
    JOIN all_parents receiver ON receiver.parent_id = to_parent_id
    WHERE giver.household_id != receiver.household_id
), reachable AS (
    SELECT id AS household_id, id AS near FROM raw_households
    UNION
    SELECT household_id, far FROM reachable JOIN links USING (near)
)
SELECT household_id,
       min(near) AS network_id,
       count(*) AS network_size,
       (SELECT count(*) FROM links WHERE links.near = household_id) AS n_neighbours
FROM reachable
GROUP BY household_id
