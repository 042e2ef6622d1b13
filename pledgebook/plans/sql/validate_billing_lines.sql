-- Rejected billing rows with the first reason that applies.
-- uses: lines
SELECT
    line_id,
    delivered_at,
    account_id,
    CASE
        WHEN coalesce(account_id, '') = '' THEN 'missing_account'
        WHEN coalesce(payer_account_id, '') = '' THEN 'missing_payer'
        WHEN coalesce(line_type, '') = '' THEN 'missing_line_type'
        WHEN billing_period IS NULL THEN 'missing_period'
        WHEN usage_start IS NULL OR usage_end IS NULL OR usage_end <= usage_start THEN 'bad_interval'
        WHEN is_usage AND usage_amount + list_cost IS NULL THEN 'missing_amount'
        WHEN (is_covered OR is_fee) AND commitment_arn IS NULL THEN 'missing_commitment'
        WHEN is_fee AND expires_at IS NULL THEN 'bad_expiry'
    END AS reason
FROM lines
WHERE reason IS NOT NULL
