-- Monthly list cost and share per account and purchase option.
-- uses: lines
WITH costs AS (
    SELECT
        account_id,
        date_trunc('month', billing_period)::DATE AS billing_month,
        purchase_option,
        coalesce(sum(list_cost), 0) AS cost
    FROM lines
    WHERE is_usage AND account_id <> '' AND billing_period IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * cost / nullif(sum(cost) OVER (PARTITION BY account_id, billing_month), 0) AS share_pct FROM costs
), previous AS (
    SELECT account_id, (billing_month + INTERVAL 1 MONTH)::DATE AS billing_month, purchase_option, share_pct
    FROM shares
)
SELECT
    account_id,
    billing_month,
    purchase_option,
    cost::DOUBLE AS list_cost,
    shares.share_pct,
    previous.share_pct AS previous_share_pct
FROM shares
LEFT JOIN previous USING (account_id, billing_month, purchase_option)
