-- One compute plan per payer against one per account.
-- uses: sized_series
SELECT
    pool.series[1] AS payer_account_id,
    pool.price * pool.level AS pooled_commitment,
    pool.savings AS pooled_savings,
    sum(member.price * member.level) AS separate_commitment,
    sum(member.savings) AS separate_savings
FROM sized_series AS pool
JOIN sized_series AS member ON member.series[1] = pool.series[1] AND member.kind = 'member' AND member.is_standard
WHERE pool.kind = 'payer' AND pool.is_standard AND pool.level > 1e-6
GROUP BY ALL
