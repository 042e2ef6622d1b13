-- The last compute plan advised to each account on each fetch day.
-- uses: read_sp_recommendations
SELECT *, fetched_at::DATE AS fetch_date
FROM read_sp_recommendations
WHERE plan_type = 'COMPUTE_SP' AND account_id <> ''
QUALIFY row_number() OVER (PARTITION BY account_id, fetch_date ORDER BY response_id DESC, pos DESC) = 1
