-- Each payer's hourly demand summarized by weekday and hour.
-- uses: line_hours
WITH busy AS (
    SELECT payer_account_id, hour, sum(cost) AS demand
    FROM line_hours
    WHERE in_window AND is_uncovered AND payer_account_id <> ''
    GROUP BY ALL
    HAVING demand >= 1e-6
), all_hours AS (
    SELECT payer_account_id, unnest(range(TIMESTAMP '2023-12-02', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT payer_account_id FROM busy)
)
SELECT
    payer_account_id,
    isodow(hour)::INT AS day_of_week,
    hour(hour)::INT AS hour_of_day,
    min(coalesce(demand, 0)) AS min_demand,
    avg(coalesce(demand, 0)) AS mean_demand,
    max(coalesce(demand, 0)) AS max_demand
FROM all_hours
LEFT JOIN busy USING (payer_account_id, hour)
GROUP BY ALL
