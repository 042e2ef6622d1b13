-- The newest advice per plan type, account and family.
-- uses: read_sp_recommendations
SELECT plan_type, account_id, instance_family, fetched_at, recommended_hourly_commitment, estimated_savings
FROM read_sp_recommendations
WHERE account_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY plan_type, account_id, instance_family ORDER BY fetched_at DESC, response_id DESC, pos DESC
) = 1
