-- Commitment cost per billing period and account, allocated by use or left with the owner.
-- uses: lines
WITH relevant AS (
    SELECT * FROM lines WHERE commitment_arn IS NOT NULL AND account_id <> '' AND billing_period IS NOT NULL
), costs AS (
    SELECT commitment_arn, billing_period, sum(fee)::DOUBLE AS cost, min(account_id) AS owner
    FROM relevant
    WHERE is_fee
    GROUP BY ALL
), users AS (
    SELECT commitment_arn, billing_period, account_id, sum(list_cost) AS used
    FROM relevant
    WHERE is_covered
    GROUP BY ALL
    HAVING used > 0
), charges AS (
    SELECT
        billing_period,
        coalesce(account_id, owner) AS charged_account,
        coalesce(cost * used / sum(used) OVER (PARTITION BY commitment_arn, billing_period), 0) AS allocated,
        if(used IS NULL, cost, 0) AS idle
    FROM costs
    LEFT JOIN users USING (commitment_arn, billing_period)
)
SELECT billing_period, charged_account AS account_id, sum(allocated) AS allocated_cost, sum(idle) AS idle_cost
FROM charges
GROUP BY ALL
