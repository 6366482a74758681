-- uses: accepted
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY total_seconds DESC, reason)::INT AS position,
       reason, n_agreements, total_seconds
FROM (
    SELECT date_trunc('month', timezone('UTC', start_time))::DATE AS month,
           coalesce(wording, 'no reason provided') AS reason,
           count(*) AS n_agreements,
           sum(seconds)::BIGINT AS total_seconds
    FROM accepted
    LEFT JOIN (
        SELECT DISTINCT additional_agreements_id AS agreement_id,
               trim(regexp_replace(lower(reason), '[ \t\r\n]+', ' ', 'g'), ' ') AS wording
        FROM raw_additional_agreements_details
        WHERE wording != ''
    ) USING (agreement_id)
    GROUP BY ALL
)
QUALIFY position <= 10
