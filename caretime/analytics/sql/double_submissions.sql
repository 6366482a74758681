-- uses: accepted
SELECT agreement_id,
       first_value(agreement_id) OVER same_terms AS original_id,
       seconds AS surplus_seconds,
       epoch_us(created_at) - epoch_us(first_value(created_at) OVER same_terms) AS delay_micros
FROM accepted
WINDOW same_terms AS (PARTITION BY from_parent_id, to_parent_id, start_time, end_time
                      ORDER BY created_at NULLS LAST, agreement_id)
QUALIFY agreement_id != original_id
