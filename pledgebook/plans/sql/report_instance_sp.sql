-- The last instance plan advice per account and family.
-- uses: roster, read_sp_recommendations
SELECT
    account_id,
    coalesce(account_name, '') AS account_name,
    instance_family, recommended_hourly_commitment, estimated_savings, estimated_savings_pct
FROM read_sp_recommendations
LEFT JOIN roster USING (account_id)
WHERE plan_type = 'EC2_INSTANCE_SP' AND fetched_at::DATE = '2024-01-31' AND account_id <> ''
QUALIFY row_number() OVER (PARTITION BY account_id, instance_family ORDER BY response_id DESC, pos DESC) = 1
