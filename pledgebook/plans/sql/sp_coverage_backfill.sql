-- Trailing plan coverage on every day of January.
-- uses: plan_days, roster
SELECT
    as_of::DATE AS as_of,
    account_id,
    sum(covered)::DOUBLE AS covered_spend,
    sum(coalesce(total, 0) - covered)::DOUBLE AS on_demand_spend,
    100 * sum(covered) / nullif(sum(total), 0) AS coverage_pct
FROM plan_days
SEMI JOIN roster USING (account_id)
JOIN range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) AS dates (as_of)
    ON usage_date BETWEEN as_of - INTERVAL 60 DAY AND as_of
GROUP BY ALL
