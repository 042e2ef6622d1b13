-- Covered, total and on-demand spend per day, account and service.
-- uses: plan_days
SELECT
    usage_date,
    account_id,
    service_code,
    covered::DOUBLE AS covered_spend,
    total::DOUBLE AS total_spend,
    (total - covered)::DOUBLE AS on_demand_spend
FROM plan_days
WHERE usage_date >= '2023-12-02'
