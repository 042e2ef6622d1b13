-- Covered usage after its commitment's expiry, or without a fee line in its period.
-- uses: lines, fee_facts
WITH billed AS (
    SELECT DISTINCT commitment_arn, billing_period, true AS has_fee FROM lines WHERE is_fee
)
SELECT
    commitment_arn,
    billing_period,
    CASE WHEN usage_start >= expiry THEN 'after_expiry' WHEN has_fee IS NULL THEN 'no_fee_row' END AS problem,
    count(*) AS row_count,
    coalesce(sum(list_cost), 0)::DOUBLE AS list_cost
FROM lines
LEFT JOIN fee_facts USING (commitment_arn)
LEFT JOIN billed USING (commitment_arn, billing_period)
WHERE is_covered AND commitment_arn IS NOT NULL AND billing_period IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
