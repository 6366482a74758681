-- uses: accepted
SELECT agreement_id, from_parent_id,
       count(*) AS n_overlapping,
       sum(greatest(ends - greatest(begins, covered_until), 0))::BIGINT AS overlapped_seconds
FROM (
    SELECT *, max(ends) OVER (PARTITION BY agreement_id ORDER BY begins
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM (
        SELECT own.agreement_id, from_parent_id,
               epoch(greatest(own.start_time, other.start_time)) AS begins,
               epoch(least(own.end_time, other.end_time)) AS ends
        FROM accepted own JOIN accepted other USING (from_parent_id)
        WHERE own.agreement_id != other.agreement_id AND begins < ends
    )
)
GROUP BY ALL
