-- uses: accepted
SELECT *, sum(seconds) OVER (PARTITION BY from_parent_id, to_parent_id
                             ORDER BY start_time, agreement_id) AS reach
FROM accepted
