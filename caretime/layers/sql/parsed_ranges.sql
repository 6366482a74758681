-- uses: bronze_agreements
SELECT DISTINCT agreement_id, during, start_time, end_time
FROM bronze_agreements
