-- Compute plans sized before each decision date and judged after it.
-- uses: line_hours, offers
WITH hourly AS (
    SELECT *, unnest([DATE '2023-11-01', DATE '2023-12-01', DATE '2024-01-01']) AS decision_date
    FROM (
        SELECT account_id, hour, greatest(sum(cost), 0) AS demand
        FROM line_hours
        WHERE is_uncovered AND account_id <> ''
        GROUP BY ALL
    )
), listed AS (
    SELECT
        account_id,
        decision_date,
        'COMPUTE_SP' AS plan_type,
        coalesce(list(demand) FILTER (hour >= decision_date - 60 AND hour < decision_date), []) AS earlier,
        coalesce(list(demand) FILTER (hour >= decision_date AND hour < decision_date + 30), []) AS later
    FROM hourly
    GROUP BY account_id, decision_date
), sized AS (
    SELECT *, list_sort(list_resize(earlier, 1440, 0))[best_rank] AS level
    FROM listed
    JOIN offers USING (plan_type)
    WHERE is_standard
)
SELECT
    account_id,
    decision_date,
    price * level AS recommended_hourly_commitment,
    list_sum([least(demand, level) - price * level FOR demand IN list_resize(earlier, 1440, 0)]) / 2
        AS expected_savings,
    list_sum([least(demand, level) - price * level FOR demand IN list_resize(later, 720, 0)]) AS realized_savings
FROM sized
WHERE level > 1e-6
