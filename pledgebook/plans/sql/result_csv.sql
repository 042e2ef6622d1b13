-- Cost per account, billing period and description.
-- uses: lines
SELECT
    account_id,
    billing_period,
    description,
    count(*) AS row_count,
    coalesce(sum(unblended_cost), 0)::DOUBLE AS unblended_cost
FROM lines
GROUP BY ALL
