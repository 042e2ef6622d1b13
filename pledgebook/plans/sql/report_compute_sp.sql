-- Commitment, coverage and compute plan advice per account.
-- uses: roster, hourly_commitment, sp_coverage, compute_advice
SELECT
    account_id,
    coalesce(account_name, '') AS account_name,
    hourly.hourly_commitment,
    covered_spend, on_demand_spend, coverage_pct,
    recommended_hourly_commitment, estimated_savings, estimated_savings_pct
FROM roster
FULL JOIN (SELECT * FROM compute_advice WHERE fetch_date = '2024-01-31') USING (account_id)
LEFT JOIN hourly_commitment AS hourly USING (account_id)
LEFT JOIN sp_coverage USING (account_id)
