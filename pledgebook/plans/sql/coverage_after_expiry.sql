-- Plan coverage without the plans that expire within each horizon.
-- uses: lines, roster
WITH expiries AS (
    SELECT plan_arn, max(expires_at) AS expiry FROM lines GROUP BY ALL
), usage AS (
    SELECT account_id, is_covered, expiry, coalesce(list_cost, 0) AS cost, unnest([30, 90, 180]) AS horizon_days
    FROM lines
    SEMI JOIN roster USING (account_id)
    LEFT JOIN expiries USING (plan_arn)
    WHERE is_eligible AND starts_in_window
)
SELECT
    account_id,
    horizon_days,
    sum(cost)::DOUBLE AS eligible_spend,
    sum(if(is_covered, cost, 0))::DOUBLE AS covered_spend,
    sum(if(is_covered AND expiry < DATE '2024-01-31' + horizon_days, cost, 0))::DOUBLE AS expiring_spend,
    100 * (covered_spend - expiring_spend) / eligible_spend AS projected_coverage_pct
FROM usage
GROUP BY account_id, horizon_days
HAVING sum(cost) > 0
