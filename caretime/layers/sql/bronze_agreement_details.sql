SELECT additional_agreements_id, reason, created_at, updated_at
FROM raw_additional_agreements_details
