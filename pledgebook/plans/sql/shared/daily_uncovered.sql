-- Every account's uncovered compute spend on each day from 2023-11-04 to the report date, idle days included.
-- uses: lines
WITH spent AS (
    SELECT account_id, usage_start::DATE AS usage_date, sum(list_cost) AS total
    FROM lines
    WHERE is_uncovered AND account_id <> ''
    GROUP BY ALL
), calendar AS (
    SELECT account_id, DATE '2023-12-02' + day::INT AS usage_date, day
    FROM (SELECT account_id, unnest(range(-28, 60)) AS day FROM (SELECT DISTINCT account_id FROM spent))
)
SELECT calendar.*, greatest(total, 0) AS spend
FROM calendar
LEFT JOIN spent USING (account_id, usage_date)
