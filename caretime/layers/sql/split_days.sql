-- uses: parsed_ranges
SELECT agreement_id,
       midnight::DATE AS report_date,
       greatest(start_time, timezone('UTC', midnight)) AS piece_start,
       least(end_time, timezone('UTC', midnight + INTERVAL 1 DAY)) AS piece_end,
       epoch_us(piece_end) - epoch_us(piece_start) AS overlap_micros
FROM (
    SELECT *, unnest(generate_series(timezone('UTC', start_time)::DATE,
                                     timezone('UTC', end_time)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM parsed_ranges
    WHERE start_time <= end_time
)
