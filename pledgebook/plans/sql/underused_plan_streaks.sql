-- Runs of three or more underused days. Each day belongs to the last run that starts on or before it.
-- uses: lines
WITH underused AS (
    SELECT plan_arn, usage_start::DATE AS day, sum(plan_amount) AS total, coalesce(sum(plan_used), 0) AS used
    FROM lines
    WHERE line_type = 'SavingsPlanRecurringFee' AND plan_arn IS NOT NULL AND usage_start IS NOT NULL
    GROUP BY ALL
    HAVING total > 0 AND 5 * used < 4 * total
), starts AS (
    SELECT plan_arn, day AS first_day FROM underused
    EXCEPT
    SELECT plan_arn, day + 1 FROM underused
)
SELECT
    underused.plan_arn,
    first_day,
    max(day) AS last_day,
    count(*) AS day_count,
    sum(total - used)::DOUBLE AS unused_commitment
FROM underused
ASOF JOIN starts ON underused.plan_arn = starts.plan_arn AND day >= first_day
GROUP BY ALL
HAVING day_count >= 3
