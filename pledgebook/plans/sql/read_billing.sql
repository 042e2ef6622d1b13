-- Control totals per billing period and payer.
-- uses: lines
SELECT
    billing_period,
    payer_account_id,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(unblended_cost), 0)::DOUBLE AS unblended_cost,
    coalesce(sum(list_cost), 0)::DOUBLE AS list_cost,
    min(usage_start) AS first_usage_start,
    max(usage_end) AS last_usage_end
FROM lines
GROUP BY ALL
