-- Listed plans and their commitment per owner.
-- uses: read_plans, roster
SELECT
    account_id,
    coalesce(account_name, '') AS account_name,
    count(*) AS plan_count,
    coalesce(sum(hourly_commitment), 0) AS hourly_commitment
FROM (
    SELECT *
    FROM read_plans
    WHERE fetched_at::DATE = '2024-01-31'
    QUALIFY row_number() OVER (PARTITION BY plan_arn ORDER BY response_id DESC, pos DESC) = 1
)
LEFT JOIN roster USING (account_id)
WHERE account_id <> ''
GROUP BY ALL
