-- Plan purchases in the two weeks after each piece of advice.
-- uses: compute_advice, lines
WITH purchases AS (
    SELECT account_id AS buyer, plan_arn, min(usage_start)::DATE AS purchase_date
    FROM lines
    WHERE line_type = 'SavingsPlanRecurringFee' AND plan_arn IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id,
    fetch_date,
    recommended_hourly_commitment,
    count(plan_arn) AS plans_bought,
    first(plan_arn ORDER BY purchase_date, plan_arn) AS first_plan_arn,
    min(purchase_date) AS first_purchase_date
FROM compute_advice
LEFT JOIN purchases ON buyer = account_id AND purchase_date - fetch_date BETWEEN 1 AND 14
GROUP BY ALL
