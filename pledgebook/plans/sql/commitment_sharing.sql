-- Covered usage per billing period, commitment owner and user.
-- uses: lines, fee_facts
SELECT
    billing_period,
    owner_account_id,
    account_id AS user_account_id,
    owner_account_id <> account_id AS is_shared,
    count(DISTINCT commitment_arn) AS commitment_count,
    coalesce(sum(list_cost), 0)::DOUBLE AS covered_list_cost
FROM lines
LEFT JOIN fee_facts USING (commitment_arn)
WHERE is_covered AND commitment_arn IS NOT NULL AND account_id <> '' AND billing_period IS NOT NULL
GROUP BY ALL
