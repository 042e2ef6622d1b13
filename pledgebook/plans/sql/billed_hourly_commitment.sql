-- The plan fees of the first of the month over 24, rounded to cents with halves to even.
-- uses: sp_utilization_daily, roster
WITH first_day AS (
    SELECT
        account_id,
        sign(total_commitment) AS direction,
        abs(total_commitment)::VARCHAR::DECIMAL(28, 10) * 100 AS cents_per_day,
        cents_per_day % 24 AS rest,
        round((cents_per_day - rest) / 24) AS cents
    FROM sp_utilization_daily
    WHERE usage_date = '2024-01-01'
)
SELECT account_id, direction * (cents + (rest > 12 OR rest = 12 AND cents % 2 = 1)::INT) / 100 AS hourly_commitment
FROM roster
LEFT JOIN first_day USING (account_id)
