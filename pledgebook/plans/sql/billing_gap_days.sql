-- The missing days between each payer's present ones, listed and grouped by the day before them.
-- uses: lines
WITH present AS (
    SELECT DISTINCT payer_account_id, usage_start::DATE AS day
    FROM lines
    WHERE is_usage AND payer_account_id <> '' AND usage_start IS NOT NULL
), missing AS (
    SELECT payer_account_id, day, unnest(range(day + 1, next_day, INTERVAL 1 DAY))::DATE AS missing_day
    FROM (SELECT *, lead(day) OVER (PARTITION BY payer_account_id ORDER BY day) AS next_day FROM present)
)
SELECT
    payer_account_id,
    min(missing_day) AS first_missing_day,
    max(missing_day) AS last_missing_day,
    count(*) AS day_count,
    count(*) FILTER (missing_day >= '2023-12-02' AND missing_day < '2024-01-31') AS days_in_window
FROM missing
GROUP BY payer_account_id, day
