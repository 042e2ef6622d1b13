-- The provider's commitment for the first of the month over 24, rounded to cents with halves to even.
-- uses: read_sp_utilization, roster
WITH latest AS (
    SELECT
        account_id,
        sign(total_commitment) AS direction,
        abs(total_commitment)::VARCHAR::DECIMAL(28, 10) * 100 AS cents_per_day,
        cents_per_day % 24 AS rest,
        round((cents_per_day - rest) / 24) AS cents
    FROM read_sp_utilization
    WHERE fetched_at::DATE = '2024-01-31' AND usage_date = '2024-01-01' AND pos = 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id)
)
SELECT account_id, direction * (cents + (rest > 12 OR rest = 12 AND cents % 2 = 1)::INT) / 100 AS hourly_commitment
FROM roster
LEFT JOIN latest USING (account_id)
