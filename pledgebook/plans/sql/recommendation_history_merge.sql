-- The versions of each account's advised commitment.
-- uses: compute_advice
WITH days AS (
    SELECT account_id, fetch_date, recommended_hourly_commitment AS value FROM compute_advice WHERE value IS NOT NULL
), changes AS (
    SELECT * FROM days QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY account_id ORDER BY fetch_date)
), versions AS (
    SELECT *, lead(fetch_date) OVER (PARTITION BY account_id ORDER BY fetch_date) AS valid_to FROM changes
)
SELECT
    account_id,
    versions.fetch_date AS valid_from,
    valid_to,
    max(days.fetch_date) AS last_seen,
    versions.value AS recommended_hourly_commitment
FROM versions
JOIN days USING (account_id)
WHERE valid_to IS NULL OR days.fetch_date < valid_to
GROUP BY ALL
