-- The hourly commitment on 2024-01-01 by the bill, the utilization response and the plan list.
-- uses: lines, read_sp_utilization, read_plans
WITH figures (account_id, source, per_day) AS (
    SELECT account_id, 'billed', sum(plan_amount)
    FROM lines
    WHERE line_type = 'SavingsPlanRecurringFee' AND usage_start::DATE = '2024-01-01'
    GROUP BY account_id
    UNION ALL
    SELECT account_id, 'reported', arg_max_null(total_commitment, response_id)::DECIMAL(28, 10)
    FROM read_sp_utilization
    WHERE fetched_at::DATE = '2024-01-03' AND pos = 0 AND usage_date = '2024-01-01'
    GROUP BY account_id
    UNION ALL
    SELECT account_id, 'listed', sum(24 * hourly_commitment::DECIMAL(28, 10))
    FROM (
        SELECT *
        FROM read_plans
        WHERE fetched_at::DATE = '2024-01-03'
        QUALIFY row_number() OVER (PARTITION BY plan_arn ORDER BY response_id DESC, pos DESC) = 1
    )
    WHERE state = 'active'
    GROUP BY account_id
)
SELECT
    account_id,
    max(per_day) FILTER (source = 'billed') / 24 AS billed,
    max(per_day) FILTER (source = 'reported') / 24 AS reported,
    max(per_day) FILTER (source = 'listed') / 24 AS listed,
    if(count(*) < 3, 'incomplete', if(max(per_day) - min(per_day) <= 0.24, 'agree', 'differ')) AS status
FROM figures
WHERE account_id <> '' AND per_day IS NOT NULL
GROUP BY account_id
