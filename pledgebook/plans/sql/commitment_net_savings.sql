-- Cost and covered list cost per commitment and billing period.
-- uses: lines
SELECT
    commitment_arn,
    billing_period,
    cost::DOUBLE AS commitment_cost,
    covered::DOUBLE AS covered_list_cost,
    (covered - cost)::DOUBLE AS net_savings,
    (sum(covered - cost) OVER (PARTITION BY commitment_arn ORDER BY billing_period))::DOUBLE AS savings_to_date
FROM (
    SELECT commitment_arn, billing_period, sum(fee) AS cost, coalesce(sum(list_cost) FILTER (is_covered), 0) AS covered
    FROM lines
    WHERE (is_fee OR is_covered) AND commitment_arn IS NOT NULL AND billing_period IS NOT NULL
    GROUP BY ALL
)
