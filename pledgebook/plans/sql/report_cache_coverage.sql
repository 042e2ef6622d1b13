-- Every roster account's cache coverage in its region with most on-demand hours.
-- uses: roster, ri_coverage
SELECT account_id, account_name, region, reserved_hours, on_demand_hours, coverage_pct, on_demand_cost
FROM roster
LEFT JOIN (SELECT * FROM ri_coverage WHERE service = 'AmazonElastiCache') USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY on_demand_hours DESC NULLS FIRST, region NULLS LAST) = 1
