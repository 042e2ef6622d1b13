-- Commitments that end within 90 days, with their usage in January.
-- uses: lines, fee_facts
SELECT
    commitment_arn,
    owner_account_id,
    expiry AS expires_at,
    (expiry::DATE - DATE '2024-01-31')::INT AS days_left,
    coalesce(sum(list_cost), 0)::DOUBLE AS covered_list_cost,
    count(DISTINCT nullif(account_id, '')) AS user_count
FROM fee_facts
LEFT JOIN (SELECT * FROM lines WHERE is_covered AND usage_start >= '2024-01-01' AND usage_start < '2024-01-31')
    USING (commitment_arn)
WHERE expiry >= '2024-01-31' AND expiry < '2024-04-30'
GROUP BY ALL
