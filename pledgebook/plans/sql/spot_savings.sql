-- List and paid cost of spot servers.
-- uses: lines
SELECT
    billing_period,
    region,
    string_split(description, ' ')[1] AS instance_type,
    coalesce(sum(usage_amount), 0)::DOUBLE AS usage_hours,
    sum(list_cost)::DOUBLE AS list_cost,
    sum(unblended_cost)::DOUBLE AS paid_cost,
    100 * sum(list_cost - unblended_cost) / nullif(sum(list_cost), 0) AS savings_pct
FROM lines
WHERE line_type = 'Usage' AND product_code = 'AmazonEC2' AND purchase_option = 'Spot'
    AND list_cost + unblended_cost IS NOT NULL
GROUP BY ALL
