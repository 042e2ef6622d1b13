-- Plan coverage at four grains.
-- uses: lines
WITH days AS (
    SELECT
        payer_account_id,
        account_id,
        service_code,
        usage_end::DATE AS usage_date,
        coalesce(sum(list_cost), 0) AS total,
        greatest(sum(list_cost) FILTER (is_covered), 0) AS covered
    FROM lines
    WHERE is_eligible AND payer_account_id <> '' AND account_id <> '' AND usage_end >= '2023-12-02'
    GROUP BY ALL
), grains AS (
    SELECT 'service' AS grain, payer_account_id, account_id, service_code, total, covered FROM days
    UNION ALL
    SELECT 'account', payer_account_id, account_id, NULL, total, covered FROM days
    UNION ALL
    SELECT 'payer', payer_account_id, NULL, NULL, total, covered FROM days
    UNION ALL
    SELECT 'total', NULL, NULL, NULL, total, covered FROM days
)
SELECT
    grain,
    payer_account_id,
    account_id,
    service_code,
    sum(covered)::DOUBLE AS covered_spend,
    sum(total - covered)::DOUBLE AS on_demand_spend,
    100 * sum(covered) / nullif(sum(total), 0) AS coverage_pct
FROM grains
GROUP BY ALL
