-- The best compute plan per account and offer.
-- uses: sized_series
SELECT
    series[1] AS account_id,
    term_years,
    payment_option,
    price * level AS recommended_hourly_commitment,
    price * level * 8760 * term_years AS total_obligation,
    savings * 730 / 1440 AS monthly_savings,
    utilization_pct
FROM sized_series
WHERE kind = 'account' AND level > 1e-6
