-- Plan coverage per roster account and month.
-- uses: plan_days, roster
SELECT
    account_id,
    date_trunc('month', usage_date)::DATE AS usage_month,
    sum(covered)::DOUBLE AS covered_spend,
    sum(coalesce(total, 0) - covered)::DOUBLE AS on_demand_spend,
    100 * sum(covered) / nullif(sum(total), 0) AS coverage_pct
FROM plan_days
SEMI JOIN roster USING (account_id)
GROUP BY ALL
