-- uses: validate_agreements
SELECT agreement_id, from_parent_id, to_parent_id, start_time, end_time, created_at,
       (epoch(end_time) - epoch(start_time))::BIGINT AS seconds
FROM validate_agreements
JOIN (SELECT DISTINCT id, created_at FROM raw_additional_agreements) ON id = agreement_id
WHERE status = 'accepted'
