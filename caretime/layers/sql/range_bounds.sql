SELECT during,
       max(instant) FILTER (place = 1) AS start_time,
       max(instant) FILTER (place = 2) AS end_time
FROM (
    SELECT during, place,
           trim(split_part(during, ',', place), '[]() ') AS piece,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS date_and_time,
           TRY_CAST(CASE
               WHEN regexp_full_match(piece, '\d{4}-\d\d-\d\d') THEN piece || ' 00:00:00+00'
               WHEN regexp_full_match(piece, date_and_time) THEN piece || '+00'
               WHEN regexp_full_match(piece, date_and_time || '(Z|[+-]\d\d(:\d\d)?)') THEN piece
           END AS TIMESTAMPTZ) AS instant
    FROM (
        SELECT during, unnest([1, 2]) AS place
        FROM (SELECT during FROM raw_additional_agreements
              UNION SELECT during FROM raw_agreement_changes)
    )
)
GROUP BY during
