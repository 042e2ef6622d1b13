-- Reported plan coverage next to that of the lines' latest versions, where the two differ.
-- uses: lines, sp_coverage
WITH latest_versions AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY delivered_at DESC) = 1
), days AS (
    SELECT account_id, sum(list_cost) AS total, greatest(sum(list_cost) FILTER (is_covered), 0) AS covered
    FROM latest_versions
    WHERE is_eligible AND usage_end >= '2023-12-02'
    GROUP BY account_id, service_code, usage_end::DATE
)
SELECT
    account_id,
    covered_spend,
    on_demand_spend,
    coverage_pct,
    round(paid)::BIGINT AS corrected_covered_spend,
    round(rest)::BIGINT AS corrected_on_demand_spend,
    if(paid = 0, 0, round(round(100 * paid / nullif(paid + rest, 0), 11)))::BIGINT AS corrected_coverage_pct
FROM sp_coverage
LEFT JOIN (SELECT account_id, sum(covered) AS paid, sum(total - covered) AS rest FROM days GROUP BY ALL)
    USING (account_id)
WHERE covered_spend IS DISTINCT FROM corrected_covered_spend
    OR on_demand_spend IS DISTINCT FROM corrected_on_demand_spend
    OR coverage_pct IS DISTINCT FROM corrected_coverage_pct
