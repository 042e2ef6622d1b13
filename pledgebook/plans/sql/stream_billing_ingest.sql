-- Distinct billing rows per delivery day and billing period.
-- uses: lines
SELECT
    delivered_at::DATE AS delivery_date,
    billing_period,
    count(*) AS row_count,
    count(*) FILTER (delivered_at > usage_end + INTERVAL 72 HOUR) AS late_count,
    coalesce(sum(unblended_cost), 0)::DOUBLE AS unblended_cost
FROM (SELECT DISTINCT line_id, delivered_at, billing_period, usage_end, unblended_cost FROM lines)
GROUP BY ALL
