-- Each commitment's owner and expiry according to its fee lines.
-- uses: lines
SELECT commitment_arn, min(account_id) FILTER (account_id <> '') AS owner_account_id, max(expires_at) AS expiry
FROM lines
WHERE is_fee AND commitment_arn IS NOT NULL
GROUP BY ALL
