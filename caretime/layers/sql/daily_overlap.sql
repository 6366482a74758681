-- uses: split_days
SELECT agreement_id, report_date,
       (floor(epoch_us(piece_end) / 1e6) - floor(epoch_us(piece_start) / 1e6))::BIGINT AS seconds
FROM split_days
WHERE seconds > 0
