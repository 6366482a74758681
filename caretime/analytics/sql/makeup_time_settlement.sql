-- uses: seconds_given_so_far
SELECT own.agreement_id,
       sum(if(back.reach IS NULL, 0,
              least(own.reach, back.reach)
              - greatest(own.reach - own.seconds, back.reach - back.seconds)))::BIGINT
           AS settled_seconds,
       any_value(own.seconds) - settled_seconds AS open_seconds,
       max(back.agreement_id) FILTER (back.reach >= own.reach) AS settled_by
FROM seconds_given_so_far own
LEFT JOIN seconds_given_so_far back
    ON back.from_parent_id = own.to_parent_id AND back.to_parent_id = own.from_parent_id
    AND back.reach - back.seconds < own.reach AND own.reach - own.seconds < back.reach
GROUP BY own.agreement_id
