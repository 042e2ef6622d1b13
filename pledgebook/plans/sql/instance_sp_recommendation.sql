-- The best instance plan per account, family and region.
-- uses: sized_series
SELECT
    series[1] AS account_id,
    series[2] AS instance_family,
    series[3] AS region,
    price * level AS recommended_hourly_commitment,
    savings AS estimated_savings,
    100 * savings / total AS estimated_savings_pct,
    savings * 730 / 1440 AS monthly_savings,
    utilization_pct
FROM sized_series
WHERE kind = 'family' AND is_standard AND level > 1e-6
