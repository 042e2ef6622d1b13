-- The latest delivery of every line.
-- uses: lines
SELECT DISTINCT
    line_id,
    min(delivered_at) OVER (PARTITION BY line_id) AS first_delivered_at,
    delivered_at,
    billing_period,
    account_id,
    usage_amount::DOUBLE AS usage_amount,
    unblended_cost::DOUBLE AS unblended_cost,
    list_cost::DOUBLE AS list_cost
FROM lines
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY line_id)
