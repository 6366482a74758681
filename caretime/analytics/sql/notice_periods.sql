-- uses: accepted
SELECT from_parent_id,
       count(*) AS n_agreements,
       count(*) FILTER (notice IS NULL) AS n_unknown,
       count(*) FILTER (notice < 0) AS n_backdated,
       count(*) FILTER (notice BETWEEN 0 AND 86399) AS n_short,
       median(notice) AS median_notice_seconds
FROM (SELECT *, epoch(start_time) - epoch(date_trunc('second', created_at)) AS notice FROM accepted)
GROUP BY ALL
