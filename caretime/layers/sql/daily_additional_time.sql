-- uses: double_entry
SELECT report_date, parent_id,
       sum(signed_seconds)::BIGINT AS total_transfer_seconds,
       sign(total_transfer_seconds) * ((abs(total_transfer_seconds) * 100 + 1800) // 3600) / 100
           AS total_transfer_hours,
       count(DISTINCT agreement_id) AS num_agreements,
       string_agg(DISTINCT wording, '; ' ORDER BY wording) AS transfer_reasons
FROM (
    SELECT double_entry.*, coalesce(reason, 'No reason provided') AS wording
    FROM double_entry
    JOIN raw_additional_agreements ON id = agreement_id
    LEFT JOIN raw_additional_agreements_details ON additional_agreements_id = agreement_id
)
GROUP BY report_date, parent_id
