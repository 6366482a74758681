-- uses: daily_overlap
SELECT agreement_id, report_date,
       unnest(['given', 'received']) AS transfer_type,
       unnest([from_parent_id, to_parent_id]) AS parent_id,
       unnest([to_parent_id, from_parent_id]) AS counterpart_id,
       unnest([-seconds, seconds]) AS signed_seconds
FROM daily_overlap JOIN (SELECT DISTINCT * FROM raw_additional_agreements) ON id = agreement_id
