-- Each delivery is posted when it comes, and reversed when the line's next one does.
-- uses: lines
WITH deliveries AS (
    SELECT
        *,
        row_number() OVER in_order = 1 AS is_first,
        lead(delivered_at) OVER in_order AS replaced_at,
        date_trunc('month', billing_period) + INTERVAL '1 month 3 days' AS closed_at
    FROM (SELECT DISTINCT line_id, delivered_at, payer_account_id, billing_period, unblended_cost FROM lines)
    WINDOW in_order AS (PARTITION BY line_id ORDER BY delivered_at)
), postings (line_id, payer_account_id, billing_period, amount, is_first, adjusts) AS (
    SELECT line_id, payer_account_id, billing_period, unblended_cost, is_first, delivered_at >= closed_at
    FROM deliveries
    UNION ALL
    SELECT line_id, payer_account_id, billing_period, -unblended_cost, false, replaced_at >= closed_at
    FROM deliveries
    WHERE replaced_at IS NOT NULL
)
SELECT
    payer_account_id,
    billing_period,
    coalesce(sum(amount) FILTER (adjusts IS NOT TRUE), 0)::DOUBLE AS closed_cost,
    coalesce(sum(amount) FILTER (adjusts AND is_first), 0)::DOUBLE AS late_cost,
    coalesce(sum(amount) FILTER (adjusts AND NOT is_first), 0)::DOUBLE AS restated_cost,
    coalesce(sum(amount), 0)::DOUBLE AS final_cost,
    count(DISTINCT line_id) FILTER (adjusts) AS adjusted_lines
FROM postings
GROUP BY ALL
