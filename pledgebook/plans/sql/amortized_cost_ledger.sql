-- Every current line, with its commitment's sums for the period at hand.
-- uses: current_lines
WITH summed AS (
    SELECT
        *,
        sum(fee) OVER period AS fees,
        sum(list_cost) FILTER (is_covered) OVER period AS covered,
        bool_or(line_type = 'SavingsPlanRecurringFee') OVER period AS is_plan,
        sum(plan_used) FILTER (line_type = 'SavingsPlanRecurringFee') OVER period AS spend_used,
        sum(plan_amount) FILTER (line_type = 'SavingsPlanRecurringFee') OVER period AS spend_bought,
        sum(usage_amount) FILTER (line_type = 'DiscountedUsage') OVER period AS hours_used,
        sum(usage_amount) FILTER (line_type = 'RIFee') OVER period AS hours_bought
    FROM current_lines
    WINDOW period AS (PARTITION BY commitment_arn, billing_period)
), shared AS (
    SELECT
        *,
        coalesce(if(is_plan, spend_used, hours_used), 0) AS used,
        if(is_plan, spend_bought, hours_bought) AS bought,
        if(bought > 0 AND covered > 0, least(greatest(used / bought, 0), 1), 0) AS share
    FROM summed
)
SELECT
    line_id,
    billing_period,
    account_id,
    commitment_arn,
    coalesce(unblended_cost, 0)::DOUBLE AS billed_cost,
    CASE
        WHEN commitment_arn IS NULL THEN billed_cost
        WHEN is_fee THEN fee * (1 - share)
        WHEN is_covered THEN if(share = 0, 0, fees * share * coalesce(list_cost, 0) / covered)
        WHEN line_type IN ('SavingsPlanNegation', 'SavingsPlanUpfrontFee', 'Fee') THEN 0
        ELSE billed_cost
    END AS amortized_cost
FROM shared
