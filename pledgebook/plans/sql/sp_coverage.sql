-- Plan coverage per roster account, in whole dollars and percent.
-- uses: plan_days, roster
SELECT
    DATE '2024-01-31' AS as_of,
    DATE '2023-12-02' AS window_start,
    account_id,
    round(paid)::BIGINT AS covered_spend,
    round(rest)::BIGINT AS on_demand_spend,
    if(paid = 0, 0, round(round(100 * paid / nullif(paid + rest, 0), 11)))::BIGINT AS coverage_pct
FROM (
    SELECT account_id, sum(covered) AS paid, sum(total - covered) AS rest
    FROM plan_days
    SEMI JOIN roster USING (account_id)
    WHERE usage_date >= '2023-12-02'
    GROUP BY ALL
)
