-- Plan days that lost at least a cent.
-- uses: lines
SELECT
    plan_arn,
    usage_date,
    total::DOUBLE AS total_commitment,
    covered::DOUBLE AS covered_list_cost,
    (total - covered)::DOUBLE AS loss
FROM (
    SELECT
        plan_arn,
        usage_start::DATE AS usage_date,
        sum(plan_amount) FILTER (line_type = 'SavingsPlanRecurringFee') AS total,
        coalesce(sum(list_cost) FILTER (line_type = 'SavingsPlanCoveredUsage'), 0) AS covered
    FROM lines
    WHERE plan_arn IS NOT NULL AND usage_start IS NOT NULL
    GROUP BY ALL
)
WHERE total > 0 AND total - covered >= 0.01
