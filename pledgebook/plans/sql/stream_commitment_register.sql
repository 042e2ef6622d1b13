-- Each commitment's newest fee row.
-- uses: lines
SELECT
    commitment_arn,
    purchase_option,
    account_id,
    payer_account_id,
    min(usage_start) OVER (PARTITION BY commitment_arn) AS first_seen,
    usage_start AS last_seen,
    expires_at,
    if(expires_at IS NULL, 'unknown', if(expires_at < '2024-01-31', 'expired', 'active')) AS status
FROM lines
WHERE is_fee AND commitment_arn IS NOT NULL AND usage_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commitment_arn ORDER BY usage_start DESC, delivered_at DESC, line_id DESC) = 1
