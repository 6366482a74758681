-- uses: accepted, daily_overlap
SELECT *, sum(a_gave_seconds - b_gave_seconds)
              OVER (PARTITION BY parent_a, parent_b ORDER BY month)::BIGINT AS balance_seconds
FROM (
    SELECT least(from_parent_id, to_parent_id) AS parent_a,
           greatest(from_parent_id, to_parent_id) AS parent_b,
           date_trunc('month', report_date)::DATE AS month,
           sum(if(from_parent_id < to_parent_id, piece.seconds, 0))::BIGINT AS a_gave_seconds,
           sum(if(from_parent_id > to_parent_id, piece.seconds, 0))::BIGINT AS b_gave_seconds,
           count(DISTINCT agreement_id) AS n_agreements
    FROM accepted JOIN daily_overlap piece USING (agreement_id)
    GROUP BY ALL
)
